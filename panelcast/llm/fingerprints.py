"""Fingerprints that identify which paragraphs differ between two versions of a text.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of the text's
paragraph digests. Each digest is inserted into one cell in each of three tables. Subtracting one
fingerprint from another cancels any number of shared paragraphs. A pure cell, one left with a
single digest, can be decoded directly; removing that digest from its other cells exposes more pure
cells, until all are empty. If this peeling stalls, the texts are sketched again with wider tables.

Everything here is a row-level Spark expression, so no shuffle is needed.

A paragraph is a non-empty line, and a text is treated as a set of paragraphs: order and duplicates
are ignored. A null text is treated as empty.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.rows import annotate, let, text_or_empty, unique_column_name

NUM_TABLES = 3
WIDTH = 8
GROWTH_FACTOR = 4

# Shared across all attempts. Each attempt takes a few iterations, and a retry quadruples the width.
_MAX_PEEL_ITERATIONS = 128

# Only non-empty cells are stored, so storage is bounded by the number of digests at any width.
_MAX_WIDTH = 2**40


def compare_versions(
    df: DataFrame, old_column: str, new_column: str, width: int = WIDTH
) -> DataFrame:
    """Add the fingerprints of two text columns and their paragraph-level diff to each row.

    Adds ``old_fingerprint``, ``new_fingerprint`` and the fields of :func:`reconcile`, replacing
    columns of the same name. Rows are processed independently, so duplicate rows get the same
    result and empty input produces empty output. Null and empty texts have no paragraphs and
    compare as identical. Texts are never truncated.
    """
    sketches_column = unique_column_name(df, "_sketches")
    sketches = F.array(
        *(sketch(text_or_empty(name), width) for name in (old_column, new_column))
    )
    old = F.col(sketches_column)[0]
    new = F.col(sketches_column)[1]
    return annotate(
        df.withColumn(sketches_column, sketches),
        reconcile(old, new),
        lambda diff: {
            "old_fingerprint": fingerprint(old),
            "new_fingerprint": fingerprint(new),
            **{
                name: diff[name]
                for name in ("decoded", "removed", "added", "width", "likeness")
            },
        },
    ).drop(sketches_column)


def paragraph_digest(paragraph: Column) -> Column:
    return F.xxhash64(paragraph)


def sketch(text: Column, width: int = WIDTH) -> Column:
    """Build a struct of a text's paragraph ``digests`` and their ``cells`` at ``width``."""
    if width < 1:
        raise ValueError("width must be at least 1.")
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    table_width = F.lit(width).cast("long")
    return let(
        F.array_distinct(F.transform(paragraphs, paragraph_digest)),
        lambda digests: F.struct(
            digests.alias("digests"),
            table_width.alias("width"),
            _aggregate_cells(_cell_entries(digests, 1, table_width)).alias("cells"),
        ),
    )


def fingerprint(text_sketch: Column) -> Column:
    """Serialize a sketch as a bounded-length string: ``width|cell:count:digests:checks,...``."""
    cells = F.transform(
        text_sketch["cells"],
        lambda cell: F.concat_ws(
            ":",
            *(
                cell[name].cast("string")
                for name in ("cell", "count", "digest", "check")
            )
        ),
    )
    return F.concat(
        text_sketch["width"].cast("string"), F.lit("|"), F.array_join(cells, ",")
    )


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compute the :func:`reconcile` result from two stored fingerprints, without their texts.

    There is no retry, so ``decoded`` is false if the diff is too large or the widths do not match.
    """
    old_width, new_width = (
        F.substring_index(version, "|", 1).cast("long") for version in (old, new)
    )
    old_entry_count = F.aggregate(
        _parse_fingerprint(old)["count"], F.lit(0), lambda acc, count: acc + count
    )
    final_state = _peel(
        _initial_peel_state(
            _subtract_tables(_parse_fingerprint(old), _parse_fingerprint(new)),
            old_width,
        ),
        lambda state: state,
    )
    return _decode_result(
        F.when(old_width == new_width, final_state), old_entry_count / NUM_TABLES
    )


def reconcile(old: Column, new: Column) -> Column:
    """Return the diff between two sketch columns as a struct.

    ``removed`` and ``added`` are the sorted digests of the paragraphs found only in the old or only
    in the new text. ``likeness`` is the Jaccard similarity of the paragraph sets. ``width`` is the
    table width of the last attempt, and ``decoded`` is whether that attempt succeeded; if not, the
    other fields are null.
    """

    def retry_with_wider_tables(state: Column) -> Column:
        width = F.least(state["width"] * GROWTH_FACTOR, F.lit(_MAX_WIDTH))
        return _initial_peel_state(
            _subtract_tables(
                *(_cell_entries(version["digests"], 1, width) for version in (old, new))
            ),
            width,
        )

    initial_state = _initial_peel_state(
        _subtract_tables(old["cells"], new["cells"]), old["width"]
    )
    return _decode_result(
        _peel(initial_state, retry_with_wider_tables), F.size(old["digests"])
    )


def _decode_result(final_state: Column, old_size: Column) -> Column:
    def build_result(state: Column) -> Column:
        decoded = F.size(state["entries"]).eqNullSafe(0)
        removed, added = state["removed"], state["added"]
        similarity = F.try_divide(old_size - F.size(removed), old_size + F.size(added))
        return F.struct(
            decoded.alias("decoded"),
            F.when(decoded, F.sort_array(removed)).alias("removed"),
            F.when(decoded, F.sort_array(added)).alias("added"),
            state["width"].alias("width"),
            F.when(decoded, F.coalesce(similarity, F.lit(1.0))).alias("likeness"),
        )

    return let(final_state, build_result)


def _peel_state(
    entries: Column, width: Column, removed: Column, added: Column
) -> Column:
    """Build the peeling state, whose ``entries`` aggregate to the remaining non-empty cells."""
    return F.struct(
        entries.alias("entries"),
        width.alias("width"),
        removed.alias("removed"),
        added.alias("added"),
    )


def _initial_peel_state(entries: Column, width: Column) -> Column:
    empty_array = F.array().cast("array<long>")
    return _peel_state(entries, width, empty_array, empty_array)


def _peel(initial_state: Column, on_stall: Callable[[Column], Column]) -> Column:
    """Iteratively remove the digests found in pure cells until all cells are empty."""

    def find_pure_digests(cells: Column, count: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == count) & (F.hash(cell["digest"]) == cell["check"])

        return F.array_distinct(F.filter(cells, is_pure)["digest"])

    def peel_step(state: Column, _: Column) -> Column:
        def remove_digests(cells: Column, pure_digests: Column) -> Column:
            removed = pure_digests[0]
            added = pure_digests[1]
            width = state["width"]
            return F.when(
                (F.size(cells) > 0) & (F.size(removed) + F.size(added) == 0),
                on_stall(state),
            ).otherwise(
                _peel_state(
                    F.concat(
                        cells,
                        _cell_entries(removed, -1, width),
                        _cell_entries(added, 1, width),
                    ),
                    width,
                    F.concat(state["removed"], removed),
                    F.concat(state["added"], added),
                )
            )

        def peel_cells(cells: Column) -> Column:
            pure_digests = F.array(
                find_pure_digests(cells, 1), find_pure_digests(cells, -1)
            )
            return let(
                pure_digests, lambda pure_digests: remove_digests(cells, pure_digests)
            )

        done = F.size(state["entries"]) == 0
        return F.when(done, state).otherwise(
            let(_aggregate_cells(state["entries"]), peel_cells)
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PEEL_ITERATIONS)), initial_state, peel_step
    )


def _cell(index: Column, count: Column, digest: Column, checksum: Column) -> Column:
    return F.struct(
        index.alias("cell"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("check"),
    )


def _cell_entries(digests: Column, count: int, width: Column) -> Column:
    """Return the cell updates that insert each digest ``count`` times into every table."""

    def entries_for_digest(digest: Column) -> Column:
        indices = (
            width * table + F.pmod(F.xxhash64(digest, F.lit(table), width), width)
            for table in range(NUM_TABLES)
        )
        return F.array(
            *(_cell(index, F.lit(count), digest, F.hash(digest)) for index in indices)
        )

    return F.flatten(F.transform(digests, entries_for_digest))


def _subtract_tables(old: Column, new: Column) -> Column:
    """Return entries that aggregate to the old table minus the new one."""
    negated = F.transform(
        new,
        lambda cell: _cell(cell["cell"], -cell["count"], cell["digest"], cell["check"]),
    )
    return F.concat(old, negated)


def _aggregate_cells(entries: Column) -> Column:
    """Merge entries into sorted non-empty cells, summing counts and XORing digests and checksums."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        return _cell(
            acc["cell"],
            acc["count"] + entry["count"],
            acc["digest"].bitwiseXOR(entry["digest"]),
            acc["check"].bitwiseXOR(entry["check"]),
        )

    def reduce_by_cell(sorted_entries: Column) -> Column:
        def mark_group_start(entry: Column, index: Column) -> Column:
            return F.when(
                ~entry["cell"].eqNullSafe(F.get(sorted_entries, index - 1)["cell"]),
                index,
            )

        def reduce_groups(starts: Column) -> Column:
            def reduce_group(start: Column, group_index: Column) -> Column:
                end = F.coalesce(F.get(starts, group_index + 1), F.size(sorted_entries))
                remaining = F.slice(sorted_entries, start + 2, end - start - 1)
                return F.aggregate(remaining, sorted_entries[start], merge_entry)

            return F.transform(starts, reduce_group)

        return let(
            F.filter(
                F.transform(sorted_entries, mark_group_start),
                lambda index: index.isNotNull(),
            ),
            reduce_groups,
        )

    return F.filter(
        let(F.sort_array(entries), reduce_by_cell),
        lambda cell: (cell["digest"] != 0)
        | (cell["count"] != 0)
        | (cell["check"] != 0),
    )


def _parse_fingerprint(serialized: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        dtypes = ("long", "int", "long", "int")
        return _cell(*(fields[index].cast(dtype) for index, dtype in enumerate(dtypes)))

    cell_strings = F.array_remove(
        F.split(F.substring_index(serialized, "|", -1), ","), ""
    )
    return F.transform(
        cell_strings, lambda cell_string: let(F.split(cell_string, ":"), parse_cell)
    )
