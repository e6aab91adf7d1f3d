"""Normalize chat records of different layouts into canonical turns of ``role`` and ``text``.

A record's schema fingerprint is a hash of its nested field paths. Each distinct fingerprint is
matched once against a catalog of declarative layouts, then used as the join key to look up each
record's layout. Layouts compile to Spark expressions, so adding one requires no parsing code.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import quoted
from panelcast.llm.rows import (
    annotate,
    column,
    let,
    nondeterministic_udf,
    unique_column_name,
)
from panelcast.operators.batches import set_default_batch_bytes
from panelcast.operators.joins import join_dimension
from panelcast.sources.scratch import materialize_for_join

TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Turn:
    """A turn with a fixed role, omitted if none of its paths has a value.

    Non-empty texts at ``paths`` are joined with a blank line. Paths use dot notation: ``[0]``
    selects an array element, and ``[]`` concatenates the texts of all elements.
    """

    role: str
    paths: Sequence[str]


@dataclass(frozen=True)
class Message:
    """A turn whose role is read from ``role_path``. A missing role or text is an empty string."""

    role_path: str
    paths: Sequence[str]


@dataclass(frozen=True)
class ForEach:
    """Steps applied to each element of the array at ``path``, with element-relative paths."""

    path: str
    steps: Sequence["Step"]


Step = Turn | Message | ForEach


@dataclass(frozen=True)
class Layout:
    """Extraction rules for records that contain all the field paths in ``needs``."""

    name: str
    needs: Sequence[str]
    steps: Sequence[Step]
    roles: Mapping[str, str] = field(default_factory=dict)


def _prompt_response_layout(
    name: str, prompt_paths: Sequence[str], response_path: str
) -> Layout:
    history = ForEach("history", [Turn("user", ["[0]"]), Turn("assistant", ["[1]"])])
    steps = [
        _SYSTEM,
        history,
        Turn("user", prompt_paths),
        Turn("assistant", [response_path]),
    ]
    return Layout(name, [prompt_paths[0], response_path], steps)


_SYSTEM = Turn("system", ["system"])
_MESSAGE = Message("role", ["content", "content[].text"])

# Field and role names used by common chat and instruction datasets.
LAYOUTS = (
    Layout("turn", ["role", "text"], [Message("role", ["text"])]),
    Layout("messages", ["messages[]"], [_SYSTEM, ForEach("messages", [_MESSAGE])]),
    Layout(
        "speakers",
        ["conversations[]"],
        [_SYSTEM, ForEach("conversations", [Message("from", ["value"])])],
        {"human": "user", "gpt": "assistant"},
    ),
    Layout(
        "parts",
        ["contents[]"],
        [ForEach("contents", [Message("role", ["parts[].text"])])],
        {"model": "assistant"},
    ),
    Layout(
        "prompt_messages",
        ["prompt[]", "completion[]"],
        [ForEach("prompt", [_MESSAGE]), ForEach("completion", [_MESSAGE])],
    ),
    _prompt_response_layout("prompt", ["prompt"], "completion"),
    _prompt_response_layout("question", ["question"], "answer"),
    _prompt_response_layout("instruction", ["instruction", "input"], "output"),
    _prompt_response_layout(
        "instruction_in_context", ["instruction", "context"], "response"
    ),
)


def to_json_records(df: DataFrame, *passthrough: str) -> DataFrame:
    """Keep the ``passthrough`` columns and serialize the rest into a JSON ``record`` column."""
    fields = F.struct(*(quoted(name) for name in df.columns if name not in passthrough))
    record = F.to_json(fields, {"ignoreNullFields": "false"})
    return df.select(*map(column, passthrough), record.alias("record"))


def infer_record_schemas(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    record_column: str = "record",
) -> DataFrame:
    """Return each schema ``fingerprint`` with its ``paths``, ``n_records`` and best ``layout``.

    The best layout reads the most paths, with ties going to the earlier layout. It is null if no
    layout's required paths are all present. ``unread`` lists the paths it ignores. Null records and
    non-objects have no paths. Empty input gives empty output. No other columns are read.
    """
    set_default_batch_bytes(records.sparkSession)
    paths = F.col("paths")

    def score_layout(idx: int, layout: Layout) -> Column:
        unread = F.array_except(paths, F.lit(sorted(_referenced_paths(layout.steps))))
        candidate = F.struct(F.size(unread), F.lit(idx), F.lit(layout.name), unread)
        has_required_paths = (
            F.size(F.array_except(F.lit(list(layout.needs)), paths)) == 0
        )
        fields = "missed: int, place: int, layout: string, unread: array<string>"
        return F.when(has_required_paths, candidate.cast(f"struct<{fields}>"))

    best = F.array_min(F.array(*(score_layout(*entry) for entry in enumerate(layouts))))
    return (
        records.select(_extract_field_paths(column(record_column)).alias("paths"))
        .groupBy("paths")
        .agg(F.count("*").alias("n_records"))
        .select(
            F.xxhash64(paths).alias("fingerprint"),
            paths,
            "n_records",
            best.alias("best"),
        )
        .select("*", "best.layout", F.coalesce("best.unread", paths).alias("unread"))
        .drop("best")
    )


def with_turns(
    records: DataFrame,
    schemas: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    record_column: str = "record",
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and canonical ``turns`` columns to each record.

    ``schemas`` maps each ``fingerprint`` to a ``layout``. It comes from
    :func:`infer_record_schemas` and may have been reviewed and edited since. ``turns`` is null for
    records without a layout, including null and malformed ones, and for records that Spark cannot
    parse, such as those with duplicate keys.

    Empty and long texts are preserved, and numbers are cast to strings. Duplicate rows get the same
    turns. Empty input gives empty output. Existing columns with the same names are overwritten.
    """
    set_default_batch_bytes(records.sparkSession)
    join_key = unique_column_name(records, "_fingerprint")
    layout_column = unique_column_name(records, "_layout")
    record = column(record_column)
    lookup = materialize_for_join(schemas.select("fingerprint", "layout")).toDF(
        join_key, layout_column
    )
    joined = join_dimension(
        records.withColumn(join_key, F.xxhash64(_extract_field_paths(record))),
        lookup,
        [join_key],
    )

    def convert_to_turns(value: Column) -> Column:
        turns = F.when(value.isNull(), F.lit(None).cast(TURNS_TYPE))
        for layout in layouts:
            turns = turns.when(
                F.col(layout_column) == layout.name,
                _extract_turns(value, layout.steps, layout),
            )
        return turns

    return annotate(
        joined,
        let(F.try_parse_json(record), convert_to_turns),
        lambda turns: {
            "fingerprint": F.col(join_key),
            "layout": F.col(layout_column),
            "turns": turns,
        },
    ).drop(join_key, layout_column)


def field_paths(value: object, prefix: str = "") -> Iterator[str]:
    """Yield every field path in a JSON value, such as ``messages[]`` and ``messages[].role``."""
    if isinstance(value, list):
        for element in value:
            yield from field_paths(element, prefix)
    elif isinstance(value, dict):
        for name, child in value.items():
            path = prefix + name + ("[]" if isinstance(child, list) else "")
            yield path
            yield from field_paths(child, f"{path}.")


def _extract_field_paths(record: Column) -> Column:
    def parse_paths(text: bytes | None) -> list[bytes]:
        try:
            value = json.loads(text or "null")
            paths = set(field_paths(value)) if isinstance(value, dict) else ()
            return sorted(map(str.encode, paths))
        except (ValueError, RecursionError):
            return []

    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_paths, texts.to_pylist()), pa.list_(pa.string()), size=len(texts)
        )

    return nondeterministic_udf(parse_batch, "array<string>")(record.cast("binary"))


def _referenced_paths(steps: Sequence[Step], prefix: str = "") -> set[str]:
    """Return the field paths that the steps read, including their ancestor paths."""
    paths = set()
    for step in steps:
        if isinstance(step, ForEach):
            step_paths = [f"{step.path}[]"]
            paths |= _referenced_paths(step.steps, f"{prefix}{step.path}[].")
        else:
            step_paths = (
                [*step.paths, step.role_path]
                if isinstance(step, Message)
                else step.paths
            )
        for names in (path.split(".") for path in step_paths):
            paths |= {
                prefix + ".".join(names[: depth + 1]) for depth in range(len(names))
            }
    return paths


def _extract_turns(value: Column, steps: Sequence[Step], layout: Layout) -> Column:
    """Extract turns by applying ``steps`` to a parsed record or a nested element."""

    def apply_step(step: Step) -> Column:
        if isinstance(step, ForEach):
            elements = _extract_elements(value, step.path)
            return F.flatten(
                F.transform(elements, lambda x: _extract_turns(x, step.steps, layout))
            )
        texts = F.array_compact(
            F.array(*(_extract_text(value, path) for path in step.paths))
        )
        if isinstance(step, Message):
            return F.array(
                _build_turn(
                    let(_extract_text(value, step.role_path), normalize_role), texts
                )
            )
        non_empty = F.filter(F.array(texts), lambda values: F.size(values) > 0)
        return F.transform(
            non_empty, lambda values: _build_turn(F.lit(step.role), values)
        )

    def normalize_role(role: Column) -> Column:
        mapped_roles = (
            F.when(role == source, target) for source, target in layout.roles.items()
        )
        return F.coalesce(*mapped_roles, role, F.lit(""))

    return F.concat(*map(apply_step, steps))


def _build_turn(role: Column, texts: Column) -> Column:
    text = F.array_join(F.array_remove(texts, ""), "\n\n")
    return F.struct(role.alias("role"), text.alias("text"))


def _extract_text(value: Column, path: str) -> Column:
    """Return the text at ``path``, or null if the value is missing, an array or an object."""
    array_path, is_array, subpath = path.partition("[]")
    if is_array:
        parts = F.array_compact(
            F.transform(
                _extract_elements(value, array_path),
                lambda x: _extract_text(x, subpath),
            )
        )
        return let(
            parts, lambda texts: F.when(F.size(texts) > 0, F.array_join(texts, ""))
        )
    return let(
        F.try_variant_get(value, _json_path(path), "variant"),
        lambda variant: F.when(
            ~F.schema_of_variant(variant).endswith(">"), variant.cast("string")
        ),
    )


def _extract_elements(value: Column, path: str) -> Column:
    return F.coalesce(
        F.try_variant_get(value, _json_path(path), "array<variant>"), F.array()
    )


def _json_path(path: str) -> str:
    return f"${path}" if path[:1] in ("", ".", "[") else f"$.{path}"
