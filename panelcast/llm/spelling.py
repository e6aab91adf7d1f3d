"""Detect spelling variants: rare words at edit distance 1 from a much more frequent word.

Words are compared in a :class:`~panelcast.llm.bit_slices.PositionIndex`. The vocabulary is split
into blocks first, so no index has to hold all of it. A single edit leaves either the first or the
second half of a word unchanged, so each half serves as a blocking key and only the other half is
indexed. Oversized blocks are split recursively in the same way, without missing any pairs.
"""

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.bit_slices import PositionIndex
from panelcast.llm.pointers import resolve_pointer_chains
from panelcast.llm.rows import column, text_or_empty, unique_column_name
from panelcast.llm.words import run_starts, align_batches_by_key
from panelcast.operators.joins import join_dimension
from panelcast.sources.scratch import materialize_and_clean_up, materialize

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

# Shorter words are too often one edit away from an unrelated word.
MIN_LENGTH = 7

# Blocks with more words than this are split again.
BLOCK_WORDS = 8192

_BLOCK_KEY = ("width", "block", "namesake")

# Words in a block differ only in the ``width`` (or ``width + 1``) letters after the first ``skip``.
_INFIX_SQL = "substr(word, skip + 1, width + longer)"
_AFFIX_KEY = ("width", "left(word, skip)", "substr(word, skip + width + longer + 1)")
_SPLIT_HALVES_SQL = "stack(2, skip, width >> 1, skip + (width >> 1), width - (width >> 1)) AS (skip, width)"


def extract_words(
    docs: DataFrame,
    min_length: int = 1,
    letter: str = LETTER_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Explode the text into one ``word`` row per maximal run of at least ``min_length`` letters.

    ASCII letters are lowercased. Null and empty texts produce no rows, and texts are never
    truncated. The text column and any existing ``word`` column are dropped; the others are kept.
    """
    lower = F.translate(
        text_or_empty(text_column), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(
        lower, F.lit(f"(?<!{letter}){letter}{{{max(1, min_length)},}}"), 0
    )
    word_col = unique_column_name(docs, "_word")
    exploded = docs.withColumn(word_col, F.explode(words)).drop(text_column, "word")
    return exploded.withColumnRenamed(word_col, "word")


def count_words(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    word_column: str = "word",
) -> DataFrame:
    """Return each ``word`` and its count ``n``, filtered by ``min_length`` and ``min_count``.

    Length is in code points. Nulls are dropped, duplicates are counted, and no other column is read.
    """
    words = occurrences.select(column(word_column).alias("word"))
    word_counts = words.filter(F.length("word") >= min_length).groupBy("word").count()
    return word_counts.toDF("word", "n").filter(F.col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame, dominance: int = 10, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return each ``word`` with its count ``n``, ``form``, ``form_n``, ``root`` and ``n_near``.

    ``n_near`` counts the neighbors one code point insertion, deletion or substitution away. The
    most frequent neighbor (first in code-point order on ties) is the word's canonical ``form`` if
    it occurs at least ``dominance`` times as often; otherwise ``form`` and ``form_n`` are null.
    ``root`` is the end of the chain of forms, or the word itself. ``block_words`` only affects
    performance.

    Null and empty words, and rows without a positive count, are dropped. Counts of duplicate words
    are summed. Words of any length and script are compared in full. Empty input gives empty
    output, and no other column is read.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form."
        )

    def build_groups() -> DataFrame:
        valid_words = vocabulary.select("word", "n").filter("word != '' AND n > 0")
        words = materialize(
            valid_words.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
        )
        top_neighbor = F.expr(
            "min(struct(-near_n AS order, near AS word, near_n AS n)) AS best"
        )
        form = F.when(F.col("best.n") >= dominance * F.col("n"), F.col("best"))
        forms = materialize(
            find_edit_neighbors(words, block_words)
            .groupBy("word", "n")
            .agg(F.count("*").alias("n_near"), top_neighbor)
            .select(
                "word", "n_near", form["word"].alias("form"), form["n"].alias("form_n")
            )
        )
        edges = forms.filter("form IS NOT NULL").selectExpr(
            "word AS node", "form AS next"
        )
        roots = resolve_pointer_chains(edges).selectExpr("node AS word", "end AS root")
        return (
            words.join(forms, "word", "left")
            .join(roots, "word", "left")
            .selectExpr(
                "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
            )
            .fillna({"n_near": 0})
        )

    return materialize_and_clean_up(vocabulary.sparkSession, build_groups)


def find_edit_neighbors(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Return ``(word, n, near, near_n)`` for every ordered pair of words at edit distance 1.

    Input words must be distinct and non-empty. A word has at most two neighbors per position and
    letter, regardless of vocabulary size.
    """
    # Rank by affix to separate blocks whose hashes collide.
    affix_window = Window.partitionBy("width", "block").orderBy(
        *map(F.expr, _AFFIX_KEY)
    )
    pairs = (
        reduce(DataFrame.union, _generate_blocks(words, block_words))
        .withColumn("namesake", F.dense_rank().over(affix_window))
        .selectExpr(*_BLOCK_KEY, "word", "n", f"{_INFIX_SQL} AS rest")
        .sortWithinPartitions(*_BLOCK_KEY)
        .mapInArrow(_search, "word string, n long, near string, near_n long")
    )
    symmetric = "stack(2, word, n, near, near_n, near, near_n, word, n) AS (word, n, near, near_n)"
    return pairs.selectExpr(symmetric).repartition("word").distinct()


def _generate_blocks(words: DataFrame, block_words: int) -> Iterator[DataFrame]:
    """Yield DataFrames of candidate blocks that together cover every pair at edit distance 1.

    Words flagged ``longer`` are blocked with words one letter shorter. Blocks with a single word
    or only ``longer`` words are dropped. A block of width 1 cannot be split, but its size is
    bounded by the alphabet.
    """
    members = words.selectExpr("word", "n", "explode(array(0, 1)) AS longer")
    members = members.selectExpr("*", "0 AS skip", "length(word) - longer AS width")
    while True:
        halves = members.selectExpr("word", "n", "longer", _SPLIT_HALVES_SQL).filter(
            "width > 0"
        )
        halves = halves.withColumn("block", F.xxhash64(*map(F.expr, _AFFIX_KEY)))
        blocks = (
            halves.groupBy("block")
            .agg(F.count("*"), F.min("longer"), F.min("width"))
            .toDF("block", "size", "longer", "width")
            .filter("size > 1 AND longer = 0")
            .selectExpr("block", f"size > {int(block_words)} AND width > 1 AS crowded")
        )
        candidates = materialize(join_dimension(halves, blocks, ["block"], "inner"))
        yield candidates.filter("NOT crowded")
        members = candidates.filter("crowded")
        if members.isEmpty():
            return


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield pairs at edit distance 1 from sorted blocks, using one index per width and batch."""
    for batch in align_batches_by_key(batches, _BLOCK_KEY):
        widths = batch["width"].to_numpy()
        width_bounds = np.append(np.flatnonzero(run_starts(widths)), len(batch))
        for start, end in zip(width_bounds, width_bounds[1:]):
            rows = batch.slice(start, end - start)
            is_start = run_starts(*(rows[name].to_numpy() for name in _BLOCK_KEY))
            bounds = np.append(np.flatnonzero(is_start), len(rows))
            block_ids = np.cumsum(is_start)
            index = PositionIndex(
                rows["rest"].to_numpy(zero_copy_only=False), int(widths[start])
            )
            words = rows.select(["word", "n"])
            for left, right in index.near_pairs(
                bounds[block_ids - 1], bounds[block_ids]
            ):
                columns = [*words.take(left).columns, *words.take(right).columns]
                yield pa.record_batch(columns, ["word", "n", "near", "near_n"])
