"""Assign records to weighted shards by rendezvous hashing, using only Spark expressions.

Each shard scores a record from the record's key and the shard id, and the highest score wins
(Thaler and Ravishankar, 1998; weights by Schindelhauer and Schomaker, 2005). Scores are
independent of the other shards, so adding a shard moves only its proportional share of records,
all into that shard, and removing a shard moves only the records it held.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from panelcast.llm.rows import column, let, unique_column_name
from panelcast.llm.running import with_row_index

# A count of equally weighted shards, the weights of shards 0, 1, ..., or weights by shard id.
Shards = int | Sequence[float] | Mapping[int, float]


def shard_of(key: Column, shards: Shards, seed: int = 0) -> Column:
    """Return a key's shard id. Keys are distributed by weight, and ties go to the highest id."""
    shard_array = F.array(
        *(
            F.struct(
                F.lit(shard_id).alias("number"), F.lit(float(weight)).alias("weight")
            )
            for shard_id, weight in _parse_shard_weights(shards).items()
        )
    )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard: Column) -> Column:
            bits = F.shiftrightunsigned(F.xxhash64(key_hash, shard["number"]), 12)
            score = F.log((bits + 0.5) / 2.0**52) / shard["weight"]
            return F.struct(score.alias("score"), shard["number"].alias("number"))

        return F.array_max(F.transform(shard_array, score_shard))["number"]

    # Hash the key as a string so widening its column from int to long does not change its shard.
    return let(F.xxhash64(F.lit(seed), key.cast("string")), select_shard)


def assign_shards(
    df: DataFrame, shards: Shards, key_column: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    The shard depends only on the key, the shards and the seed. Slots are ordered by a hash of the
    row's atomic columns, so the order is pseudorandom and independent of input partitioning. No
    single task has to index a whole shard or all duplicates of a row. ``df`` is read twice and
    materialized in the shared directory.

    Null is a valid key. Rows with the same key share a shard, and each gets a unique slot, even
    exact duplicates. Other columns may have any type, and empty input gives empty output.
    Existing ``shard`` and ``slot`` columns are overwritten.
    """
    sharded = df.withColumn("shard", shard_of(column(key_column), shards, seed))
    atomic_cols = [
        column(field.name)
        for field in sharded.drop("slot").schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    sort_key = F.xxhash64(F.lit(seed), *atomic_cols)
    return with_row_index(sharded, "slot", F.col("shard"), sort_key)


def find_moved_rows(
    df: DataFrame,
    before: Shards,
    after: Shards,
    key_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the rows that resharding would move, with their ``old_shard`` and ``new_shard``."""
    key = column(key_column)
    shard_cols = {
        "old_shard": shard_of(key, before, seed),
        "new_shard": shard_of(key, after, seed),
    }
    return df.withColumns(shard_cols).filter("old_shard != new_shard")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 200_000) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned as ``shard=S/part=P``.

    Each part holds ``rows_per_file`` consecutive slots in order and is written by a single task.
    An existing ``part`` column is preserved, and the files go under ``part_=P`` instead.
    """
    part_col = unique_column_name(sharded, "part")
    (
        sharded.withColumn(part_col, F.expr(f"slot div {int(rows_per_file)}"))
        .repartition("shard", part_col)
        .sortWithinPartitions("shard", part_col, "slot")
        .write.partitionBy("shard", part_col)
        .parquet(path)
    )


def _parse_shard_weights(shards: Shards) -> dict[int, float]:
    if isinstance(shards, int):
        shards = [1.0] * shards
    weights = dict(shards if isinstance(shards, Mapping) else enumerate(shards))
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )
    return {shard_id: weight for shard_id, weight in weights.items() if weight}
