"""Exact counts of all frequent phrases, using one weighted de Bruijn graph per language.

The longest n-grams are the edges. Each connects its prefix (n-1)-gram node to its suffix (n-1)-gram
node. Only edges and segment endings are counted directly; the count of a node, and recursively of
every shorter phrase, is its weighted out-degree plus the number of segments that end with it.

1. Edges are pre-aggregated in each task and hash-partitioned into buckets by their first word.
   Edges in skewed buckets use their first two words instead, and so on. Each bucket therefore has
   a bounded size and holds all outgoing edges of any phrase at least as long as its prefix key.
2. Each bucket aggregates its edges and derives the shorter counts. It emits the frequent phrases,
   plus partial counts for phrases that span buckets. This is the only shuffle of the text.
3. Unary paths, which result from repeated passages, are compacted to one row each.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.edges import Runs, count_ngrams, words_by_line
from panelcast.llm.memory import chunk_batches
from panelcast.llm.pointers import resolve_pointer_chains
from panelcast.llm.rows import column, text_or_empty
from panelcast.llm.words import run_starts
from panelcast.operators.batches import set_default_batch_bytes, split_by
from panelcast.sources.scratch import materialize_and_clean_up, materialize

UNKNOWN_LANGUAGE = "und"

# Target size of a bucket's edges as text. A bucket over twice this size is considered skewed.
BUCKET_BYTES = 16 * 1024 * 1024

# Caps the size of the broadcast skew mask, which takes one byte per bucket and prefix length.
MAX_BUCKETS = 2**23

# Approximate bytes sampled per bucket to detect skew. Does not affect the counts.
_SAMPLE_BYTES = 512 * 1024

# Maximum number of runs that a task materializes as strings at a time.
_MAX_BUFFERED_RUNS = 500_000


@dataclass(frozen=True)
class PhraseGraph:
    """Per-language de Bruijn graphs, pruned to phrases with at least ``min_count`` occurrences.

    ``paths`` holds the ``lang``, ``passage`` and ``count`` of every maximal unary path: a passage
    of ``longest`` words or more whose edges and inner nodes occur nowhere else. ``nodes`` holds the
    ``lang``, ``phrase``, ``length`` and ``count`` of all other nodes and of the shorter phrases.
    The phrase of length 0 carries the language's total word count.
    """

    longest: int
    min_count: int
    paths: DataFrame
    nodes: DataFrame

    def phrases(self) -> DataFrame:
        """Return all frequent phrases with the ``nodes`` columns and path length ``path_words``."""
        tokenized = self.paths.select(
            "lang", "count", F.split("passage", " ").alias("words")
        )
        edges = _ngrams(self.longest, skip=0)
        inner_nodes = _ngrams(self.longest - 1, skip=1)
        path_phrases = tokenized.select(
            "lang",
            "count",
            F.size("words").alias("path_words"),
            F.concat(edges, inner_nodes).alias("windows"),
        ).select("lang", F.inline("windows"), "count", "path_words")
        return path_phrases.unionByName(self.nodes, allowMissingColumns=True)


def build_graph(
    docs: DataFrame,
    longest: int = 5,
    min_count: int = 100,
    bucket_bytes: int = BUCKET_BYTES,
    text_column: str = "text",
    lang_column: str = "lang",
) -> PhraseGraph:
    """Count the phrases of up to ``longest`` words in all texts, and keep the frequent ones.

    ASCII letters are lowercased. Texts are split into segments on ``. , ; : ! ?`` and line breaks,
    and segments into words on spaces and tabs. Overlapping occurrences are all counted.
    ``bucket_bytes`` only affects performance.

    A null language becomes ``und``, and null and empty texts have no words. Texts are never
    truncated, and duplicate rows are counted each time. Empty input produces an empty graph. Only
    the text and language columns are read.
    """
    if longest < 2 or min_count < 1:
        raise ValueError("longest must be at least 2, and min_count at least 1.")
    spark = docs.sparkSession
    set_default_batch_bytes(spark)
    texts = docs.select(
        F.coalesce(column(lang_column).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
            "lang"
        ),
        text_or_empty(text_column).alias("text"),
    )
    skew_mask = spark.sparkContext.broadcast(
        _find_skewed_buckets(texts, longest, bucket_bytes)
    )
    counts = materialize(
        texts.mapInArrow(
            partial(_partition_runs, longest, skew_mask),
            "lang string, depth long, bucket long, weight long, runs string",
        )
        .groupBy("lang", "depth", "bucket")
        .applyInArrow(
            lambda blocks: _count_bucket_phrases(blocks, min_count),
            "lang string, phrase string, length int, count long",
        )
        .groupBy("lang", "phrase", "length")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )
    skew_mask.destroy()

    edges = counts.filter(F.col("length") == longest)
    unary_nodes = materialize(
        _find_unary_nodes(edges, counts.filter(F.col("length") == longest - 1))
    )
    paths = materialize_and_clean_up(
        spark, lambda: _compact_unary_paths(edges, unary_nodes)
    )
    nodes = counts.filter(F.col("length") < longest).join(
        unary_nodes, ["lang", "phrase"], "left_anti"
    )
    return PhraseGraph(longest, min_count, paths, nodes)


def first_words(count: Column | str) -> Column:
    """Return the first ``count`` words of the ``phrase`` column, or the last ones if negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)


def _ngrams(length: int, skip: int) -> Column:
    """Return the n-grams of the ``words`` array, omitting ``skip`` of them at each end."""
    starts = f"slice(words, {skip + 1}, size(words) - {length + 2 * skip - 1})"
    phrase = f"array_join(slice(words, i + {skip + 1}, {length}), ' ') AS phrase"
    return F.expr(
        f"transform({starts}, (word, i) -> struct({phrase}, {length} AS length))"
    )


def _find_skewed_buckets(
    texts: DataFrame, longest: int, bucket_bytes: int
) -> np.ndarray:
    """Flag the buckets that would be skewed if all runs were partitioned by each prefix length.

    The mask has one row per prefix length, starting at 1. No bucket is flagged at the full length,
    because each task pre-aggregates duplicate edges.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_buckets = min(MAX_BUCKETS, math.ceil(total_bytes * longest / bucket_bytes))
    sample_fraction = min(1.0, _SAMPLE_BYTES / bucket_bytes)

    def compute_bucket_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text"):
            runs = Runs.of(batch["text"], longest)
            run_sizes = runs.sizes()
            for row, hashes in enumerate(runs.prefix_hashes(longest - 1)):
                bucket_ids, inverse = np.unique(
                    (hashes % num_buckets).astype(np.int64), return_inverse=True
                )
                bucket_sizes = np.bincount(inverse, run_sizes).astype(np.int64)
                yield pa.record_batch(
                    {"cell": row * num_buckets + bucket_ids, "bytes": bucket_sizes}
                )

    skewed_buckets = (
        texts.sample(sample_fraction, seed=0)
        .mapInArrow(compute_bucket_sizes, "cell long, bytes long")
        .groupBy("cell")
        .agg(F.sum("bytes").alias("bytes"))
        .filter(F.col("bytes") > 2 * bucket_bytes * sample_fraction)
    )
    skew_mask = np.zeros((longest, num_buckets), bool)
    skew_mask.put(skewed_buckets.select("cell").toArrow()["cell"].to_numpy(), True)
    return skew_mask


def _partition_runs(
    longest: int, crowded: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket each chunk's distinct runs, newline-joined into one row per prefix and weight."""
    num_buckets = crowded.value.shape[1]
    for batch in chunk_batches(batches, "text"):
        for (lang,), rows in split_by(batch, ["lang"]):
            runs = Runs.of(rows["text"], longest)
            depths, prefix_hashes = _shortest_unskewed_prefixes(runs, crowded.value)
            for offset in range(0, len(depths), _MAX_BUFFERED_RUNS):
                starts = np.arange(
                    offset, min(offset + _MAX_BUFFERED_RUNS, len(depths))
                )
                run_texts, weights, positions = runs.distinct(starts)
                order = np.lexsort([weights, prefix_hashes[positions]])
                sorted_depths = depths[positions[order]]
                sorted_hashes = prefix_hashes[positions[order]]
                is_block_start = run_starts(
                    sorted_depths, sorted_hashes, weights[order]
                )
                block_offsets = np.append(np.flatnonzero(is_block_start), len(order))
                blocks = pa.ListArray.from_arrays(block_offsets, run_texts.take(order))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(blocks)),
                        "depth": sorted_depths[is_block_start],
                        "bucket": (sorted_hashes[is_block_start] % num_buckets).astype(
                            np.int64
                        ),
                        "weight": weights[order[is_block_start]],
                        "runs": pc.binary_join(blocks, "\n"),
                    }
                )


def _shortest_unskewed_prefixes(
    runs: Runs, crowded: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and hash of each run's shortest prefix whose bucket is not skewed."""
    pending = np.arange(len(runs.lengths))
    depths = np.zeros(len(pending), np.int64)
    prefix_hashes = np.zeros(len(pending), np.uint64)
    for is_skewed, hashes in zip(crowded, runs.prefix_hashes(len(crowded))):
        depths[pending] += 1
        prefix_hashes[pending] = hashes[pending]
        pending = pending[is_skewed[prefix_hashes[pending] % len(is_skewed)]]
        if not len(pending):
            break
    return depths, prefix_hashes


def _count_bucket_phrases(blocks: pa.Table, min_count: int) -> pa.Table:
    """Count a bucket's phrases, keeping the frequent ones and all shorter than its prefix key."""
    lang = blocks["lang"][0].as_py()
    depth = blocks["depth"][0].as_py()
    runs = words_by_line(blocks["runs"].combine_chunks())
    runs_per_block = pc.count_substring(blocks["runs"], "\n").to_numpy() + 1
    weights = np.repeat(blocks["weight"].to_numpy(), runs_per_block)
    tables = []
    for length, starts, counts in count_ngrams(runs, weights):
        selected = np.flatnonzero(counts >= (min_count if length >= depth else 1))
        lengths = np.full(len(selected), length, np.int32)
        columns = {
            "lang": pa.repeat(lang, len(selected)),
            "phrase": runs.spans(starts[selected], lengths).joined(),
            "length": lengths,
            "count": counts[selected],
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _find_unary_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Find nodes whose occurrences all use one in-edge (``before``) and one out-edge (``after``).

    No segment starts or ends at such a node, so unary paths never form a cycle.
    """

    def edges_by_endpoint(word_count_expr: str, edge_alias: str) -> DataFrame:
        node = first_words(F.expr(word_count_expr)).alias("phrase")
        return edges.select("lang", node, "count", F.col("phrase").alias(edge_alias))

    join_keys = ["lang", "phrase", "count"]
    with_in_edge = nodes.join(edges_by_endpoint("1 - length", "before"), join_keys)
    return with_in_edge.join(edges_by_endpoint("length - 1", "after"), join_keys)


def _compact_unary_paths(edges: DataFrame, unary_nodes: DataFrame) -> DataFrame:
    """Compact each unary path to one row. A path lies within one segment, bounding its length."""
    pointers = unary_nodes.select(
        F.struct("lang", F.col("after").alias("phrase")).alias("node"),
        F.struct("lang", F.col("before").alias("phrase")).alias("next"),
    )
    path_positions = resolve_pointer_chains(pointers).select(
        "node.*", F.col("end.phrase").alias("opening"), "steps"
    )
    new_words = F.when(F.col("steps") > 0, first_words(F.lit(-1))).otherwise(
        F.col("phrase")
    )
    parts = F.sort_array(F.collect_list(F.struct("steps", new_words.alias("words"))))
    return (
        edges.join(path_positions, ["lang", "phrase"], "left")
        .groupBy("lang", F.coalesce("opening", "phrase"), "count")
        .agg(F.array_join(parts["words"], " ").alias("passage"))
        .select("lang", "passage", "count")
    )
