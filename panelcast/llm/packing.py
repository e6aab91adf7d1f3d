"""Pack tokenized documents into training sequences, splitting only those that are too long."""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import bins
from panelcast.llm.memory import chunk_batches
from panelcast.llm.rows import column, document_key, text_or_empty
from panelcast.llm.tokens import Encoder
from panelcast.llm.words import lengths_to_offsets
from panelcast.operators.batches import BATCH_BYTES, set_default_batch_bytes

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Per-row overhead added to the text size, so that tiny documents do not create oversized partitions.
_ROW_BYTES = 128


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    group_bytes: int = 24 * 1024 * 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize all documents and bin-pack them into sequences of up to ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than a
    sequence are split, into full-length pieces and a remainder. Pieces are hash-partitioned into
    groups covering about ``group_bytes`` of text, so all groups have the same length distribution.
    Each group is packed by best fit and a local search (see ``bins``), which wastes about one
    sequence per group.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length``, ``ids`` (little-endian 32-bit integers), ``sequence_id`` and the
    ``offset`` in that sequence. Other input columns are not read, so their names cannot conflict.

    A null or empty text is encoded as the single token ``end_id``, and no text is truncated. Every
    row is packed, including duplicates and rows with null ids. Ties between pieces of equal length
    are broken by a hash. Empty input produces no pieces. ``tokenizer_file`` only needs to exist on
    the driver.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    set_default_batch_bytes(docs.sparkSession)
    text = text_or_empty(text_column)
    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        document_key(id_column, text)["tag"].alias("tag"),
        text.alias("text"),
    )
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)).first()[0]
        or 1
    )
    num_partitions = math.ceil(total_bytes / group_bytes)

    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    pieces = texts.mapInArrow(
        partial(_tokenize_and_split, tokenizer, end_id, capacity),
        f"{_PIECES_SCHEMA}, tag long, copy long",
    )
    # Salt the hash of duplicate rows to avoid partition skew.
    salt = F.when(F.col("copy") > 0, F.spark_partition_id())
    return (
        pieces.withColumn("draw", F.xxhash64("tag", "piece", "copy", salt))
        .withColumn("group", F.pmod("draw", F.lit(num_partitions)).cast("int"))
        .drop("tag", "copy")
        .repartitionById(num_partitions, "group")
        .mapInArrow(
            partial(_pack_partition, capacity),
            f"{_PIECES_SCHEMA}, sequence_id long, offset long",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output into ``ids``, ``doc_ids`` and ``lengths`` per sequence."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _tokenize_and_split(
    tokenizer: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, which preserves the encoder and its word cache.
    state = tokenizer.value
    if "encoder" not in state:
        state["encoder"] = Encoder(state["definition"])
    tag_counts = Counter()
    for batch in chunk_batches(batches, "text", 2 * BATCH_BYTES):
        token_ids, offsets = state["encoder"].encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
        )
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        byte_offsets = (4 * lengths_to_offsets(piece_lengths)).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
        copy_indices = []
        for tag in batch["tag"].to_numpy().tolist():
            copy_indices.append(tag_counts[tag])
            tag_counts[tag] += 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": piece_lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
                "tag": batch["tag"].take(doc_indices),
                "copy": np.array(copy_indices)[doc_indices],
            }
        )


def _pack_partition(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin-pack the pieces of a partition, which holds a single group."""
    if not (batches := list(batches)):
        return
    pieces = pa.Table.from_batches(batches)
    order = np.argsort(pieces["draw"].to_numpy(), kind="stable")
    lengths = pieces["length"].to_numpy()[order].tolist()
    sequence_ids, offsets = np.zeros((2, len(order)), np.int64)
    first_sequence_id = pieces["group"][0].as_py() << 32
    for sequence_id, items in enumerate(
        bins.pack(lengths, capacity), first_sequence_id
    ):
        next_offset = 0
        for item in items:
            sequence_ids[order[item]], offsets[order[item]] = sequence_id, next_offset
            next_offset += lengths[item]
    packed = pieces.drop_columns(["draw", "group"]).append_column(
        "sequence_id", [sequence_ids]
    )
    yield from packed.append_column("offset", [offsets]).to_batches()
