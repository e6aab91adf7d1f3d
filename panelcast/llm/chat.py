"""Format chat records of any layout as training text with a loss mask, and parse the text back."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.chat_layouts import LAYOUTS, Layout, infer_record_schemas, with_turns
from panelcast.llm.rows import column, let
from panelcast.llm.running import with_row_index
from panelcast.operators.joins import join_dimension
from panelcast.sources.scratch import materialize_summary, broadcast_if_small

# Maximum records per formatted text. Longer conversations are split into multiple parts.
RECORDS_PER_PART = 1000

_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template rendering a turn as ``start``, role, ``after_role``, text, ``end``, ``after_end``.

    To prevent turn injection, control tokens (``controls``) in the text are escaped by inserting a
    backslash after their first character. Already escaped tokens get one more backslash, so
    escaping is reversible. All other text is unchanged. Roles are percent-encoded.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_end: str = "\n"
    controls: Sequence[str] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")

    def __post_init__(self) -> None:
        if not {self.start, self.end} <= set(self.controls) or self.start == self.end:
            raise ValueError("start and end must be two of the controls.")
        reserved = {"\\", *(token[:1] for token in self.controls)}
        if any(
            len(token) < 2 or token[0] == "\\" or reserved & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "A control cannot hold a backslash, or the first character of one."
            )
        if any(
            re.match(r"[\w.*%+-]|\Z", marker, re.ASCII)
            for marker in (self.after_role, *reserved)
        ):
            raise ValueError(
                "Controls and after_role must start with a sign that no role has."
            )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside_controls(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside_controls(r"\\"), "")

    def render(
        self,
        turns: Column,
        learned: Sequence[str] = ("assistant",),
        learn_end: bool = False,
    ) -> Column:
        """Render turns as a struct of the formatted ``text`` and its ``loss_spans``.

        Each span holds the zero-based ``start`` and ``end`` code point offsets of the text of a
        turn whose role is in ``learned``. With ``learn_end``, spans include the end token so that
        the model learns to stop.
        """

        def build_segment(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.start), F.url_encode(turn["role"]), F.lit(self.after_role)
            )
            return F.struct(
                header.alias("head"),
                self.escape(turn["text"]).alias("body"),
                turn["role"].isin(*learned).alias("learned"),
            )

        def concat_segments(segments: Column) -> Column:
            suffix = F.lit(self.end + self.after_end)
            texts = F.transform(
                segments, lambda x: F.concat(x["head"], x["body"], suffix)
            )
            spans = self._spans(segments, len(self.end) if learn_end else 0)
            return F.struct(
                F.array_join(texts, "").alias("text"), spans.alias("loss_spans")
            )

        return let(F.transform(turns, build_segment), concat_segments)

    def parse(self, text: Column) -> Column:
        """Parse text produced by :meth:`render` back into turns."""
        start, after_role, end = map(
            _escape_regex, (self.start, self.after_role, self.end)
        )
        segments = F.regexp_extract_all(text, F.lit(f"(?s){start}(.*?){end}"), 1)

        def parse_turn(fields: Column) -> Column:
            role = F.url_decode(fields[0])
            body = self.unescape(fields[1])
            return F.struct(role.alias("role"), body.alias("text"))

        return F.transform(
            F.transform(segments, lambda x: F.split(x, after_role, 2)), parse_turn
        )

    def _inside_controls(self, wanted: str) -> str:
        """Build a regex matching ``wanted`` right after the first character of a control token."""
        return "|".join(
            rf"(?<={_escape_regex(token[0])}){wanted}(?=\\*+{_escape_regex(token[1:])})"
            for token in self.controls
        )

    def _spans(self, segments: Column, extra_chars: int) -> Column:
        def accumulate(acc: Column, segment: Column) -> Column:
            start = acc["at"] + F.length(segment["head"])
            end = start + F.length(segment["body"])
            span = F.struct(start.alias("start"), (end + extra_chars).alias("end"))
            spans = F.when(segment["learned"], F.array_append(acc["spans"], span))
            return F.struct(
                (end + len(self.end + self.after_end)).alias("at"),
                spans.otherwise(acc["spans"]).alias("spans"),
            )

        initial = F.struct(
            F.lit(0).alias("at"), F.array().cast(_SPANS_TYPE).alias("spans")
        )
        return F.aggregate(segments, initial, accumulate)["spans"]


def collect_turns(
    records: DataFrame,
    schemas: DataFrame | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
    part_records: int = RECORDS_PER_PART,
    id_column: str = "conv_id",
    order_column: str | None = "turn",
    record_column: str = "record",
) -> DataFrame:
    """Group JSON records by ``conv_id`` and collect their canonical ``turns`` in order.

    A record holds any number of turns in one of the ``layouts``. ``schemas`` maps records to
    layouts and is inferred if omitted. Unreadable records, including null and malformed ones, are
    counted in ``n_unread``. Each conversation yields one row, ``part`` 0 of ``n_parts``, unless it
    exceeds ``part_records`` records, in which case it is sorted across tasks and split into parts.

    Records with a null ID form one conversation. Null sort keys come last, and ties are broken by
    role and text. Null roles and texts become empty strings, and long texts are not truncated.
    Duplicate rows yield duplicate turns. Empty input gives empty output. No other columns are read.
    """
    sort_key = column(order_column) if order_column else F.lit(0)
    projected = records.select(
        F.struct(column(id_column).alias("conv_id")).alias("chat"),
        sort_key.alias("place"),
        column(record_column).alias("record"),
    )
    schemas = (
        materialize_summary(infer_record_schemas(projected, layouts))
        if schemas is None
        else schemas
    )
    part_counts = projected.groupBy("chat").agg(
        F.ceil(F.count("*") / part_records).alias("n_parts")
    )
    multipart_chats = materialize_summary(part_counts.filter("n_parts > 1"))
    joined = join_dimension(projected, broadcast_if_small(multipart_chats), ["chat"])

    def build_entries(df: DataFrame) -> DataFrame:
        entry = F.struct(F.isnull("place").alias("last"), "place", "turns").alias(
            "entry"
        )
        return with_turns(df, schemas, layouts).select("chat", "n_parts", entry)

    single_part = build_entries(joined.filter("n_parts IS NULL"))
    entries = single_part.withColumns({"n_parts": F.expr("1L"), "part": F.expr("0L")})
    if not multipart_chats.isEmpty():
        multipart = build_entries(joined.filter("n_parts IS NOT NULL"))
        indexed = with_row_index(multipart, "part", F.col("chat"), F.col("entry"))
        entries = entries.union(
            indexed.withColumn("part", F.expr(f"part div {int(part_records)}"))
        )
    return (
        entries.groupBy("chat", "part", "n_parts")
        .agg(F.sort_array(F.collect_list("entry"))["turns"].alias("turns"))
        .selectExpr(
            "chat.conv_id",
            "part",
            "n_parts",
            "flatten(array_compact(turns)) AS turns",
            "size(turns) - size(array_compact(turns)) AS n_unread",
        )
    )


def format_chats(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    learned: Sequence[str] = ("assistant",),
    learn_end: bool = False,
) -> DataFrame:
    """Replace ``turns`` from :func:`collect_turns` with the rendered ``text`` and ``loss_spans``.

    Rows without turns get an empty text. Existing columns with the same names are overwritten.
    """
    rendered = chats.withColumn(
        "turns", template.render(F.col("turns"), learned, learn_end)
    )
    fields = {name: F.col("turns")[name] for name in ("text", "loss_spans")}
    return rendered.withColumns(fields).drop("turns")


def _escape_regex(text: str) -> str:
    """Build a regex that matches ``text`` literally."""
    return "".join(rf"\x{{{ord(char):x}}}" for char in text)
