"""Near-duplicate clustering using MinHash LSH with sequential Bayesian verification.

1. Documents with the same shingle set are collapsed into one node.
2. Nodes whose signatures match in a band share a bucket.
3. Each node is compared with one neighbor: the center of the largest number of its buckets. This
   connects a large cluster of near duplicates with one comparison per member.
4. A large cluster or shared boilerplate creates oversized buckets with similar members in many
   bands. Oversized buckets with the same center are merged. A merged bucket with many components
   is marked as templated: buckets mostly contained in it are merged into it, and members with too
   many exclusive shingles to be near duplicates of another component are pruned.
5. Buckets that still hold several components are split into tiles of bounded size, in which every
   pair from different components is a candidate. Members of a bucket's largest component are never
   paired with each other.
6. The block size of a templated bucket scales with the bucket, up to a limit on the shingle count,
   and its members are compared by their deviations from the template (see ``templates``).

In steps 3, 5 and 6, signatures are compared batch by batch until the posterior rules a pair out,
and the remaining pairs are verified on their full shingle sets. Pairs exist only inside a task,
which returns just the edges that connect two components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from panelcast.llm.components import connected_components
from panelcast.llm.memory import chunk_batches
from panelcast.llm.minhash import SimilarityConfig
from panelcast.llm.rows import (
    MAX_ID,
    annotate_from,
    document_key,
    text_or_empty,
    unique_column_name,
)
from panelcast.llm.templates import DeviationSketch
from panelcast.llm.words import run_starts
from panelcast.operators.batches import set_default_batch_bytes
from panelcast.operators.joins import join_dimension
from panelcast.operators.ranking import top_n_per_key
from panelcast.sources.scratch import materialize_and_clean_up, materialize

BLOCK_SIZE = 128

# A templated bucket is split into up to this many blocks, and into more only once those are full.
# A node's load there is one block slot per ``_SHINGLES_PER_SLOT`` shingles, at least ``_MIN_LOAD``.
_SPREAD = 8
_SHINGLES_PER_SLOT = 8192
_MIN_LOAD = 1 / 32

# Number of nodes of a templated tile compared at a time, sized to fit the CPU cache.
_STRIP = 32

# A tile pairs two blocks of a bucket. ``band`` is the bucket's band index, -1 for a merged bucket,
# or ``_TEMPLATED`` for a merged bucket with many components.
_TEMPLATED = -2
_TILE_KEY = ["bucket", "low", "high"]
_ASSIGNMENT_COLUMNS = [*_TILE_KEY, "band", "block", "node", "component"]
_ASSIGNMENT_SCHEMA = (
    "bucket long, low int, high int, band int, block int, node long, component long"
)


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near duplicates, adding ``n_shingles``, ``component_id`` and ``kept`` to every row.

    A component is a set of documents transitively connected by near-duplicate pairs. Its id is its
    minimum document id, and that document is kept. ``block_size``, the typical number of nodes per
    block of a tile, affects only performance.

    Null texts and texts without words have no shingles and never match. Texts are never truncated.
    Null ids sort last, so ``component_id`` is null only if all ids in the component are. Ties
    between rows with the same id are broken by a hash of the text. Exact duplicate rows are treated
    as one document and get the same result. Empty input produces empty output. The new columns
    overwrite existing columns of the same name.
    """
    text = text_or_empty(text_column)
    doc_key = document_key(id_column, text)
    texts = docs.select(doc_key.alias("doc"), text.alias("text"))
    clusters = materialize_and_clean_up(
        docs.sparkSession, lambda: _cluster_documents(texts, similarity, block_size)
    )
    return annotate_from(
        docs,
        doc_key,
        clusters,
        lambda matched: {
            "n_shingles": matched["size"],
            "component_id": F.nullif(matched["first"]["id"], F.lit(MAX_ID)),
            "kept": matched["first"] == matched["key"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per component of :func:`group_near_duplicates`, preserving the input schema."""
    text = text_or_empty(text_column)
    doc_key = document_key(id_column, text)
    key_column = unique_column_name(docs, "_doc")
    texts = docs.select(doc_key.alias("doc"), text.alias("text"))
    canonical_keys = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _cluster_documents(texts, similarity)
        .filter("key = first")
        .select(F.col("key").alias(key_column)),
    )
    distinct_docs = top_n_per_key(
        docs.withColumn(key_column, doc_key), [key_column], [key_column], 1
    )
    return distinct_docs.join(canonical_keys, key_column, "left_semi").drop(key_column)


def _cluster_documents(
    texts: DataFrame, similarity: SimilarityConfig, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each document's ``key``, shingle set ``size`` and canonical document (``first``)."""
    set_default_batch_bytes(texts.sparkSession)
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_sketches, similarity),
            "doc struct<id: long, tag: long>, size long, digest binary, signature binary",
        )
    )
    nodes = materialize(
        top_n_per_key(sketches.filter("size > 0"), ["digest"], ["doc"], 1).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    members = materialize(
        _with_centers(materialize(_find_candidate_buckets(nodes, similarity)))
    )
    candidates = nodes.join(members.select("node").distinct(), "node", "left_semi")
    shingle_sets = _compute_shingle_sets(texts, candidates, similarity)
    roots = _find_components(
        members, shingle_sets, similarity.with_tables(), block_size
    )

    labeled_nodes = _with_component(nodes.select("node", "digest", "doc"), roots)
    canonical_docs = labeled_nodes.groupBy("component").agg(F.min("doc").alias("first"))
    canonical_by_digest = join_dimension(
        labeled_nodes, canonical_docs, ["component"]
    ).select("digest", "first")
    documents = sketches.select("doc", "size", "digest").distinct()
    return join_dimension(documents, canonical_by_digest, ["digest"]).select(
        F.col("doc").alias("key"), "size", F.coalesce("first", "doc").alias("first")
    )


def _compute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute shingle sets for ``nodes`` only, as they are too large to store for every node."""
    shingle_sets = join_dimension(
        texts, nodes.drop("digest"), ["doc"], "inner"
    ).mapInArrow(
        partial(_with_shingles, similarity),
        "node long, size long, signature binary, shingles array<long>",
    )
    return materialize(top_n_per_key(shingle_sets, ["node"], ["node"], 1), packed=True)


def _find_components(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return the component ``root`` of each connected ``node`` (steps 3 to 6)."""
    roots = connected_components(
        _verify_candidates(_build_center_pairs(members), shingle_sets, similarity)
    )
    members = materialize(_with_component(members, roots))

    tiles = _assign_tiles(
        _merge_buckets(members, shingle_sets, similarity, block_size), block_size
    )
    candidates = _partition_by_tile(tiles, shingle_sets.drop("shingles")).mapInArrow(
        partial(_filter_candidate_rows, similarity), _ASSIGNMENT_SCHEMA
    )
    edges = materialize(_verify_candidates(candidates, shingle_sets, similarity))
    return roots if edges.isEmpty() else connected_components(edges.union(roots))


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "text"):
        shingles, offsets = similarity.shingle_sets(batch["text"])
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "size": np.diff(offsets),
                "digest": [
                    xxh3_128_digest(shingle_set)
                    for shingle_set in np.split(shingles, offsets[1:-1])
                ],
                "signature": [
                    row.tobytes() for row in similarity.signatures(shingles, offsets)
                ],
            }
        )


def _with_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "text"):
        shingles, offsets = similarity.shingle_sets(batch["text"])
        shingle_sets = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
        yield batch.select(["node", "size", "signature"]).append_column(
            "shingles", shingle_sets
        )


def _find_candidate_buckets(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of LSH buckets with multiple nodes, with the bucket size as ``crowd``."""
    width = similarity.band_width
    bucket_keys = F.transform(
        F.lit(list(range(similarity.bands))),
        lambda band: F.xxhash64(
            band, F.col("signature").substr(band * width + 1, F.lit(width))
        ),
    )
    members = nodes.select("node", F.posexplode(bucket_keys).alias("band", "bucket"))
    candidate_buckets = (
        members.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    return join_dimension(members, candidate_buckets, ["bucket"], "inner")


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_dimension(df, roots, ["node"])
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


def _with_centers(members: DataFrame) -> DataFrame:
    """Add each bucket's ``center``: the member whose buckets have the largest total size.

    When texts are edits of one original, the center is the original or a text close to it.
    """
    centrality = members.groupBy("node").agg(F.sum("crowd").alias("company"))
    centers = (
        join_dimension(members, centrality, ["node"])
        .groupBy("bucket")
        .agg(F.max(F.struct("company", "node")).alias("center"))
    )
    return join_dimension(members, centers, ["bucket"])


def _build_center_pairs(members: DataFrame) -> DataFrame:
    """Build a two-node tile pairing each node with its most frequent bucket center."""
    pairs = (
        members.filter("node != center.node")
        .groupBy("node", "center")
        .count()
        .groupBy(F.col("node").alias("bucket"))
        .agg(F.max(F.struct("count", "center"))["center"]["node"].alias("center"))
    )
    pair_members = pairs.select(
        "bucket", F.explode(F.array("bucket", "center")).alias("node")
    )
    return pair_members.selectExpr(
        "bucket",
        "0 AS low",
        "0 AS high",
        "-1 AS band",
        "0 AS block",
        "node",
        "node AS component",
    )


def _merge_buckets(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Merge and prune buckets (step 4), returning the remaining members with their block ``load``."""
    is_oversized = F.col("crowd") > block_size
    center_exprs = ("xxhash64(center) AS bucket", "-1 AS band", "node", "component")
    merged = materialize(
        members.filter(is_oversized).selectExpr(*center_exprs).distinct()
    )
    members = members.filter(~is_oversized).select(merged.columns).union(merged)
    component_counts = merged.groupBy("bucket").agg(
        F.count_distinct("component").alias("components")
    )
    templated_buckets = materialize(
        component_counts.filter(F.col("components") > block_size)
    )
    if templated_buckets.isEmpty():
        return members.withColumn("load", F.lit(1.0))

    targets = materialize(
        _find_merge_targets(
            members, join_dimension(merged, templated_buckets, ["bucket"], "inner")
        )
    )
    members = join_dimension(members, targets, ["bucket"])
    regular_members = (
        members.filter("home IS NULL").drop("home").withColumn("load", F.lit(1.0))
    )
    target_exprs = ("home AS bucket", f"{_TEMPLATED} AS band", "node", "component")
    templated_members = materialize(
        members.filter("home IS NOT NULL").selectExpr(*target_exprs).distinct()
    )
    load = F.greatest(F.col("size") / _SHINGLES_PER_SLOT, F.lit(_MIN_LOAD))
    candidates = _prune_candidates(
        templated_members, shingle_sets, similarity
    ).withColumn("load", load)
    return materialize(
        candidates.select(regular_members.columns).union(regular_members)
    )


def _find_merge_targets(members: DataFrame, templated_members: DataFrame) -> DataFrame:
    """Return the buckets to merge into a templated bucket, with the target bucket as ``home``.

    Each node votes for the largest templated bucket that contains it, if any, and a bucket takes
    its members' most common vote. Its pairs are then compared once in the target bucket instead of
    once per band.
    """
    largest_bucket = F.max(F.struct("components", "bucket"))["bucket"].alias("home")
    return (
        join_dimension(
            members, templated_members.groupBy("node").agg(largest_bucket), ["node"]
        )
        .groupBy("bucket", "home")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "home"))["home"].alias("home"))
        .filter("home IS NOT NULL")
    )


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that an exact Jaccard bound rules out as near duplicates of another component.

    A shingle is private to a component if, within ``members``, all of its nodes have it and no
    other node does. The intersection of a cross-component pair excludes the private shingles of
    both sides. The remaining members are returned with their shingle set ``size``.
    """
    nodes = members.select("node", "component").distinct()
    join_keys = ["component", "holders"]
    private_counts = (
        join_dimension(
            nodes, shingle_sets.select("node", "shingles"), ["node"], "inner"
        )
        .select("component", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("component"), F.count("*"), F.min("component") == F.max("component"))
        .toDF("shingle", *join_keys, "exclusive")
        .filter("exclusive")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("private"))
        .join(nodes.groupBy("component").agg(F.count("*").alias("holders")), join_keys)
    )
    annotated = join_dimension(
        members, materialize(private_counts), ["component"]
    ).fillna({"private": 0})
    min_private = annotated.groupBy("bucket").agg(F.min("private").alias("fewest"))
    stats = join_dimension(
        join_dimension(annotated, min_private, ["bucket"]),
        shingle_sets.select("node", "size"),
        ["node"],
    )
    can_match = similarity.reached(F.expr("size - private"), F.expr("size + fewest"))
    return stats.filter(can_match).select(*members.columns, "size")


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Split each multi-component bucket into tiles that cover every cross-component pair.

    A small bucket is a single block. In a large one, the members outside the largest component fill
    the first blocks, and only those blocks are paired with every block. A block has about
    ``block_size`` slots, and each member uses ``load`` of them.
    """

    def num_blocks_sql(count_sql: str, load_sql: str) -> str:
        min_blocks_sql = f"least(ceil(({count_sql}) / {block_size}), {_SPREAD})"
        return f"int(greatest({min_blocks_sql}, ceil(({load_sql}) / {block_size})))"

    buckets = (
        members.groupBy("bucket", "component")
        .agg(F.count("*").alias("count"), F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component", "load")).alias("main"),
            F.sum("count").alias("total"),
            F.sum("load").alias("load"),
        )
        .filter("main.count < total")
        .selectExpr(
            "bucket",
            f"if(total > {block_size}, main.component, NULL) AS main",
            f"{num_blocks_sql('total - main.count', 'load - main.load')} AS outer_blocks",
            f"if(total > {block_size}, {num_blocks_sql('main.count', 'main.load')}, 0) AS main_blocks",
        )
    )
    assignments = join_dimension(members, buckets, ["bucket"], "inner").selectExpr(
        "*",
        """int(if(component = main,
                  outer_blocks + pmod(xxhash64(node), main_blocks),
                  pmod(xxhash64(node), outer_blocks))) AS block""",
        "explode(sequence(0, outer_blocks - 1 + if(component = main, 0, main_blocks))) AS other",
    )
    tile_coords = {
        "low": F.least("block", "other"),
        "high": F.greatest("block", "other"),
    }
    return assignments.withColumns(tile_coords).select(*_ASSIGNMENT_COLUMNS)


def _partition_by_tile(assignments: DataFrame, node_features: DataFrame) -> DataFrame:
    joined = join_dimension(assignments, node_features, ["node"], "inner")
    return joined.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "size", "node"
    )


def _verify_candidates(
    assignments: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    return _partition_by_tile(assignments, shingle_sets).mapInArrow(
        partial(_find_verified_edges, similarity), "a long, b long"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = np.flatnonzero(
            run_starts(*(combined[name].to_numpy() for name in _TILE_KEY))
        )[-1]
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
        pending = [combined.slice(last_tile_start)]
    yield from pending


class _TileBatch:
    """A batch of complete, contiguous tiles, each sorted by shingle set size."""

    def __init__(self, batch: pa.RecordBatch, similarity: SimilarityConfig) -> None:
        self.similarity = similarity
        self.band, self.block, self.size = (
            batch[name].to_numpy() for name in ("band", "block", "size")
        )
        self.component = batch["component"].to_numpy().copy()
        bucket, low, high = (batch[name].to_numpy() for name in _TILE_KEY)
        self.one_block = low == high
        is_tile_start = run_starts(bucket, low, high)
        bounds = np.append(np.flatnonzero(is_tile_start), len(batch))
        tile_ids = np.cumsum(is_tile_start)
        self.start = bounds[tile_ids - 1]
        self.end = bounds[tile_ids]
        signature_bytes = b"".join(batch["signature"].to_numpy(zero_copy_only=False))
        self.signatures = np.frombuffer(signature_bytes, np.uint8).reshape(
            len(batch), -1
        )

    def surviving_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate row pairs in non-templated tiles, at row distance 1, 2, and so on."""
        rows = np.flatnonzero(self.band != _TEMPLATED)
        distance = 0
        while len(rows):
            distance += 1
            rows = rows[rows + distance < self.end[rows]]
            rows = rows[
                self.similarity.reached(self.size[rows], self.size[rows + distance])
            ]
            is_eligible = self.one_block[rows] | (
                self.block[rows] != self.block[rows + distance]
            )
            left = rows[
                is_eligible & (self.component[rows] != self.component[rows + distance])
            ]
            left = left[
                self.similarity.survivors(self.signatures, left, left + distance)
            ]
            if len(left):
                left = left[self._first_meeting(left, left + distance)]
                yield left, left + distance

    def templated_pairs(
        self, shingle_sets: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate row pairs in templated tiles, filtered by their template deviations."""
        for start in np.unique(self.start[self.band == _TEMPLATED]):
            tile = slice(start, self.end[start])
            deviations = DeviationSketch(shingle_sets[tile], self.similarity)
            component = self.component[tile]
            in_first_block = self.block[tile] == self.block[start]
            left_rows = np.flatnonzero(in_first_block)
            right = (
                left_rows if self.one_block[start] else np.flatnonzero(~in_first_block)
            )
            for left in np.split(left_rows, range(_STRIP, len(left_rows), _STRIP)):
                candidate_mask = component[left, None] != component[right]
                if self.one_block[start]:
                    candidate_mask &= left[:, None] < right
                left_candidates, right_candidates = deviations.survivors(
                    left, right, candidate_mask
                )
                yield start + left_candidates, start + right_candidates

    def _first_meeting(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask that deduplicates pairs across bands, keeping the first matching band."""
        bands = self.similarity.bands
        width = self.similarity.band_width
        matches = (
            self.signatures[left, : bands * width]
            == self.signatures[right, : bands * width]
        )
        return (
            matches.reshape(-1, bands, width).all(axis=2).argmax(axis=1)
            >= self.band[left]
        )

    def unite(self, left: int, right: int) -> None:
        tile_components = self.component[self.start[left] : self.end[left]]
        tile_components[tile_components == self.component[right]] = self.component[left]


def _filter_candidate_rows(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the rows that need full shingle sets: those in candidate pairs or templated tiles."""
    for batch in _rebatch_by_tile(batches):
        is_candidate = batch["band"].to_numpy() == _TEMPLATED
        for left, right in _TileBatch(batch, similarity).surviving_pairs():
            is_candidate[left] = is_candidate[right] = True
        yield batch.select(_ASSIGNMENT_COLUMNS).filter(pa.array(is_candidate))


def _find_verified_edges(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield verified edges between components. Each tile produces fewer edges than it has rows."""
    for batch in _rebatch_by_tile(batches):
        tiles, edges = _TileBatch(batch, similarity), []
        shingle_sets = [
            shingles.values.to_numpy().view(np.uint64) for shingles in batch["shingles"]
        ]
        for left_rows, right_rows in chain(
            tiles.surviving_pairs(), tiles.templated_pairs(shingle_sets)
        ):
            for left, right in zip(left_rows.tolist(), right_rows.tolist()):
                is_cross_component = tiles.component[left] != tiles.component[right]
                if is_cross_component and similarity.confirms(
                    shingle_sets[left], shingle_sets[right]
                ):
                    tiles.unite(left, right)
                    edges.append((left, right))
        endpoints = batch["component"].to_numpy()[
            np.array(edges, np.int64).reshape(-1, 2)
        ]
        yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})
