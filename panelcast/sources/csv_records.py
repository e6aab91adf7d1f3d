"""Splittable CSV record reader for files of any size, with support for multiline fields.

A task that starts mid-file cannot know whether it is inside a quoted field, so it tracks a running
quote parity for both initial states. Chaining the final parities of the splits in file order then
resolves each split's actual state. Only lines that belong to multiline records are shuffled.

A literal quote, as in ``5'11"``, would break simple quote counting. Each line is therefore parsed
from both states, and it either preserves the parity, flips it, or resets it to a fixed value.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import csv_text
from panelcast.operators.joins import join_dimension
from panelcast.session import LOW_OPEN_COST_SETTINGS, apply_default_settings
from panelcast.sources.scratch import (
    materialize_summary,
    broadcast_if_small,
    materialize,
    materialize_for_join,
)

# Prevents an unclosed quote from pulling the rest of its file into a single task.
MAX_RECORD_BYTES = 128 * 1024 * 1024

_SPLIT_KEYS = ["path", "split"]
_RECORD_KEYS = ["path", "record_no"]

# Whether a line starts and ends inside quotes, and how many records in its split end before it.
_STATE_SCHEMA = "struct<continued: boolean, open: boolean, record: bigint>"
_INITIAL_QUOTE_STATES = ("from_outside", "from_inside")

_IS_COMPRESSED = r"path RLIKE r'\.(bz2|deflate|gz|lz4|snappy|zstd?)$'"


class Records(NamedTuple):
    """Unparsed CSV records and their source files.

    ``rows`` contains the ``path``, zero-based ``record_no`` and ``text`` of each non-empty record.
    ``paths`` lists the non-empty files.
    """

    rows: DataFrame
    paths: DataFrame

    def headers(self) -> DataFrame:
        """Return the ``path`` and parsed ``header`` of each file with at least one record."""
        header_rows = self.rows.filter("record_no = 0")
        return header_rows.select(
            "path", csv_text.fields(F.col("text")).alias("header")
        )


def read_records(
    spark: SparkSession,
    path: str,
    line_breaks: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    **options,
) -> Records:
    """Read records from a file, or from the files in a folder selected by the reader ``options``.

    Records end at LF, CRLF or EOF. If ``line_breaks`` is false, each line is a record. Multiline
    records larger than ``max_record_bytes`` have null text. Byte order marks are stripped. The
    files are scanned once and materialized to scratch storage, so splits stay stable even if the
    cluster changes between passes.
    """
    apply_default_settings(spark, LOW_OPEN_COST_SETTINGS)
    raw_lines = (
        spark.read.options(**options)
        .text(path, lineSep="\n")
        .selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split",
            "_metadata.file_size",
            "monotonically_increasing_id() AS line",
            "value AS text",
            "octet_length(value) + 1L AS bytes",
            r"value IN ('', '\r') AS blank",
        )
    )
    lines = materialize(raw_lines.withColumn("states", _line_quote_states(line_breaks)))
    splits = materialize_summary(_resolve_split_states(lines))

    ends_in_crlf = (
        r"NOT state.open AND NOT line <=> unended_line AND endswith(text, '\r')"
    )
    resolved_lines = (
        join_dimension(lines, broadcast_if_small(splits), _SPLIT_KEYS, "inner")
        .withColumn(
            "state", F.expr("if(inside, states.from_inside, states.from_outside)")
        )
        .withColumn("record_no", F.expr("first_record + state.record"))
        .withColumn(
            "text", F.expr(f"if({ends_in_crlf}, left(text, length(text) - 1), text)")
        )
    )
    rows = resolved_lines.filter("NOT (state.continued OR state.open) AND text != ''")
    rows = rows.select(*_RECORD_KEYS, "text")
    if line_breaks:
        rows = rows.union(
            _assemble_records(
                resolved_lines.filter("state.continued OR state.open"), max_record_bytes
            )
        )
    return Records(rows, splits.select("path").distinct())


def ends_inside_quotes(
    opens_quote: np.ndarray, stays_open: np.ndarray, starts_inside: bool
) -> np.ndarray:
    """Return the running quote parity after each line, given the initial state ``starts_inside``.

    ``opens_quote`` flags lines that end inside quotes when they start outside. ``stays_open``
    flags lines that end inside quotes when they start inside.
    """
    flip_parity = np.logical_xor.accumulate(opens_quote & ~stays_open)
    last_reset = np.maximum.accumulate(
        (opens_quote == stays_open) * np.arange(1, len(opens_quote) + 1)
    )
    return np.append(starts_inside, opens_quote ^ flip_parity)[last_reset] ^ flip_parity


def _line_quote_states(line_breaks: bool) -> Column:
    """Compute each line's state for both ``_INITIAL_QUOTE_STATES``.

    Only a split hash and three flags per line are sent from the JVM to Python.
    """
    text, always_false = F.col("text"), F.lit(False)
    flags = F.struct(
        F.xxhash64(*_SPLIT_KEYS),
        csv_text.opens_quote(text) if line_breaks else always_false,
        csv_text.stays_in_quotes(text) if line_breaks else always_false,
        "blank",
    )
    fields = ", ".join(
        f"{initial_state}: {_STATE_SCHEMA}" for initial_state in _INITIAL_QUOTE_STATES
    )
    return F.arrow_udf(_scan_quote_states, f"struct<{fields}>").asNondeterministic()(
        flags
    )


def _scan_quote_states(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield the per-line quote states for each Arrow batch.

    A task reads each of its splits in full and in order, so state carries over between batches.
    """
    current_split, running_states = None, []
    for batch in batches:
        split_ids, opens_quote, stays_open, is_blank = (
            flag.to_numpy(False) for flag in batch.flatten()
        )
        starts_open, ends_open = np.zeros(
            (2, len(_INITIAL_QUOTE_STATES), len(batch)), bool
        )
        record_offsets = np.zeros((len(_INITIAL_QUOTE_STATES), len(batch)), np.int64)
        for indices in np.split(
            np.arange(len(batch)), np.flatnonzero(np.diff(split_ids)) + 1
        ):
            if split_ids[indices[0]] != current_split:
                current_split = split_ids[indices[0]]
                running_states = [(False, 0), (True, 0)]
            for i, (starts_inside, record_count) in enumerate(running_states):
                parity = ends_inside_quotes(
                    opens_quote[indices], stays_open[indices], starts_inside
                )
                ends_record = ~parity & ~is_blank[indices]
                starts_open[i, indices], ends_open[i, indices] = (
                    np.append(starts_inside, parity[:-1]),
                    parity,
                )
                record_offsets[i, indices] = (
                    record_count + np.cumsum(ends_record) - ends_record
                )
                running_states[i] = (parity[-1], record_count + ends_record.sum())
        field_names = ["continued", "open", "record"]
        states = [
            pa.StructArray.from_arrays(s, field_names)
            for s in zip(starts_open, ends_open, record_offsets)
        ]
        yield pa.StructArray.from_arrays(states, _INITIAL_QUOTE_STATES)


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Determine whether each split starts ``inside`` quotes, and its ``first_record`` number.

    Applies the :func:`ends_inside_quotes` algorithm to splits instead of lines. ``unended_line``
    identifies a file's last line if it has no trailing newline, which is detected by comparing the
    total line bytes with the file size.
    """

    def build_aggregates(initial_state: str) -> Iterator[Column]:
        state = f"states.{initial_state}"
        yield F.expr(f"max_by({state}.open, line) AS open_{initial_state}")
        yield F.expr(
            f"count_if(NOT {state}.open AND NOT blank) AS ended_{initial_state}"
        )

    file_window = "OVER (PARTITION BY path)"
    running_window = "OVER (PARTITION BY path ORDER BY split)"
    flip_count = (
        f"sum(int(open_from_outside AND NOT open_from_inside)) {running_window}"
    )
    reset_parity = (
        "if(open_from_outside = open_from_inside, int(open_from_outside) + flips, null)"
    )
    # Without a trailing newline the total is 1 byte over, or 2 under if a 3-byte BOM was stripped.
    is_unterminated = (
        f"sum(bytes) {file_window} - file_size IN (1, -2) AND NOT {_IS_COMPRESSED}"
    )
    return (
        lines.groupBy(*_SPLIT_KEYS, "file_size")
        .agg(
            F.expr("sum(bytes) AS bytes"),
            F.expr("max(line) AS last_line"),
            *(
                column
                for initial_state in _INITIAL_QUOTE_STATES
                for column in build_aggregates(initial_state)
            ),
        )
        .withColumn("flips", F.expr(flip_count))
        .withColumn(
            "parity",
            F.expr(f"coalesce(last({reset_parity}, true) {running_window}, 0) + flips"),
        )
        .withColumn("inside", F.expr(f"lag(parity % 2 = 1, 1, false) {running_window}"))
        .withColumn(
            "ended", F.expr("if(inside, ended_from_inside, ended_from_outside)")
        )
        .selectExpr(
            *_SPLIT_KEYS,
            "inside",
            f"sum(ended) {running_window} - ended AS first_record",
            f"if(split = max(split) {file_window} AND {is_unterminated}, last_line, null) AS unended_line",
        )
    )


def _assemble_records(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Concatenate lines into multiline records, with null text for oversized records."""
    sizes = lines.groupBy(*_RECORD_KEYS).agg(F.expr("sum(bytes) AS oversize"))
    flagged_lines = join_dimension(
        lines,
        materialize_for_join(sizes.filter(F.col("oversize") > max_record_bytes)),
        _RECORD_KEYS,
    )
    sorted_lines_expr = (
        "sort_array(collect_list(if(oversize IS NULL, (split, line, text), null))).text"
    )
    text = F.expr(rf"nullif(array_join({sorted_lines_expr}, '\n'), '') AS text")
    return flagged_lines.groupBy(*_RECORD_KEYS).agg(text)
