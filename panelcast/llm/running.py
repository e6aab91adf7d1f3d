"""Row indices and cumulative sums in random order, within groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.rows import unique_column_name
from panelcast.sources.scratch import materialize

# Each group is split into 2 ** BLOCK_BITS blocks.
BLOCK_BITS = 10


def with_row_index(
    df: DataFrame, name: str, group_key: Column, sort_key: Column
) -> DataFrame:
    """Add column ``name``: each row's zero-based index in its non-null group, by ``sort_key``.

    Rows are range-partitioned evenly, sorted and materialized, and only row counts are combined
    across partitions. Ties are broken by input partition id, so any number of duplicates can
    spread across partitions and a retried task routes every row the same way.
    """
    aliases = [f"own_{i}" for i in range(len(df.columns))]
    sort_cols = ["group", "draw", "origin"]
    id_cols = {
        "slice": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.select("*", group_key, sort_key, F.spark_partition_id())
        .toDF(*aliases, *sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(id_cols)
        .drop("draw", "origin")
    )
    running_total = F.sum("size").over(Window.partitionBy("group").orderBy("slice"))
    offsets = materialize(
        sorted_df.groupBy("group", "slice")
        .agg(F.count("*").alias("size"), F.min("serial").alias("first"))
        .select(
            "group",
            "slice",
            (running_total - F.col("size") - F.col("first")).alias("offset"),
        )
    )
    index_col = unique_column_name(df, "_place")
    joined = sorted_df.join(offsets, ["group", "slice"]).select(
        *aliases, F.expr("serial + offset")
    )
    return (
        joined.toDF(*df.columns, index_col)
        .withColumn(name, F.col(index_col))
        .drop(index_col)
    )


def with_exclusive_cumsum(
    df: DataFrame, name: str, group_key: Column, sort_key: Column, amount: Column
) -> DataFrame:
    """Add column ``name``: the sum of ``amount`` over the preceding rows in the same group.

    Rows are ordered by ``sort_key``, a 64-bit hash, with ties in arbitrary order. Its high bits
    split each group into blocks. Each block is summed in a single task, and only block totals are
    combined across tasks. ``df`` is read twice.
    """
    block_col = unique_column_name(df, "_block")
    offset_col = unique_column_name(df, "_offset")
    block_id = F.shiftright(sort_key, 64 - BLOCK_BITS)
    keyed = df.withColumn(
        block_col, F.struct(group_key.alias("group"), block_id.alias("part"))
    )

    group_window = Window.partitionBy("key.group").orderBy("key.part")
    offsets = (
        keyed.select(F.col(block_col).alias("key"), amount.alias("amount"))
        .groupBy("key")
        .agg(F.sum("amount").alias("total"))
        .select(
            "key", (F.sum("total").over(group_window) - F.col("total")).alias("before")
        )
        .select(F.col("key").alias(block_col), F.col("before").alias(offset_col))
    )
    window = (
        Window.partitionBy(block_col)
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumsum = F.col(offset_col) + F.sum(amount).over(window) - amount
    return (
        keyed.join(offsets, block_col)
        .withColumn(name, cumsum)
        .drop(block_col, offset_col)
    )
