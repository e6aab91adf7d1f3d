"""Audit formatted chats by parsing them back to verify their turns and loss masks."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.chat import ChatTemplate
from panelcast.operators.batches import iter_rows, set_default_batch_bytes

_AUDIT_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
            formatted_chars long"""
_MAX_BUFFERED_ROWS = 4096


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums per ``conv_id`` using only the formatted text and loss spans.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped code points in the loss spans. Hashing is
    sequential, so the parts of a multipart conversation stream through a single task in order.
    Single-part conversations are not shuffled. Empty input gives empty output.
    """
    set_default_batch_bytes(formatted.sparkSession)
    text = F.col("text")
    loss_texts = F.transform(
        "loss_spans",
        lambda span: template.unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )
    serialized_turns = F.transform(
        template.parse(text),
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    parts = formatted.select(
        "conv_id",
        "part",
        "n_parts",
        serialized_turns.alias("turns"),
        F.array_join(loss_texts, "").alias("learned"),
        F.length(text).alias("chars"),
    )
    multipart = (
        parts.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chats = groupby(iter_rows(batches), itemgetter("conv_id"))
        audits = (
            {"conv_id": conv_id} | _compute_audit_totals(rows)
            for conv_id, rows in chats
        )
        for batch in batched(audits, _MAX_BUFFERED_ROWS):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    single_part = parts.where("n_parts = 1")
    return single_part.mapInArrow(audit_partition, schema).union(
        multipart.mapInArrow(audit_partition, schema)
    )


def _compute_audit_totals(parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    for part in parts:
        turns_hash.update("".join(part["turns"]).encode())
        loss_hash.update(part["learned"].encode())
        counts["n_turns"] += len(part["turns"])
        counts["loss_chars"] += len(part["learned"])
        counts["formatted_chars"] += part["chars"]
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
