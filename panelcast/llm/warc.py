"""Indexed WARC archives that support reading selected records without a full scan.

An archive folder contains the ``.warc.gz`` files in ``archives`` and a Parquet ``index`` with the
file, offset, length, URL and digest of each record. To read, filter the index with any DataFrame
operation and pass it to :func:`read_records`.

Tasks access the files through pyarrow, so the folder must be on a filesystem that pyarrow supports
and all executors share: HDFS, S3, GCS or a shared mount.
"""

import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm import warc_records
from panelcast.llm.memory import chunk_batches
from panelcast.llm.rows import annotate_from, column, text_or_empty
from panelcast.operators.batches import iter_rows, set_default_batch_bytes
from panelcast.operators.joins import join_dimension
from panelcast.operators.ranking import top_n_per_key
from panelcast.sources import files
from panelcast.sources.scratch import materialize, shuffle_cleanup, create_local_table

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "payload_digest": pa.string(),
    "refers_to": pa.int64(),
}
INDEX_SCHEMA = pa.schema(
    _METADATA_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
RECORDS_SCHEMA = pa.schema(_METADATA_FIELDS | {"payload": pa.binary()})

_MEGABYTE = 1024 * 1024
_TASK_BYTES = 128 * _MEGABYTE
_BATCH_ROWS = 5_000


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1024 * _MEGABYTE,
    level: int = 3,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a folder with no existing index, and return the new index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored as a ``response`` and the others as ``revisit`` records that refer to it. The writer
    rolls over to a new file once the current one reaches ``file_bytes``.

    Each task attempt writes to unique file names, and Spark commits the index rows of only one
    attempt. The index therefore lists each page exactly once, even after executor loss, and is the
    source of truth for what is archived.

    Null HTML becomes an empty payload, and pages are never truncated. A null URL is archived as
    ``about:blank``; the index keeps every URL unchanged. Null ids sort last, and ties are broken by
    URL. Exact duplicate rows each get a record, all of the same type. Empty input produces an empty
    index and no archive files. Other columns are not read.
    """
    spark = pages.sparkSession
    set_default_batch_bytes(spark)
    folder = files.qualify_path(spark, folder)
    payload = text_or_empty(html_column).cast("binary")
    captures = pages.select(
        column(id_column).cast("long").alias("page_id"),
        column(url_column).cast("string").alias("url"),
        payload.alias("payload"),
    ).withColumn("payload_digest", F.sha2("payload", 256))

    page_key = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "url")
    originals = materialize(
        captures.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min(page_key).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    index = (
        join_dimension(captures, originals, ["payload_digest"])
        .withColumn(
            "original", F.when(F.col("original") != page_key, F.col("original"))
        )
        .mapInArrow(
            partial(_write, f"{folder}/archives", warc_date, file_bytes, level),
            from_arrow_schema(INDEX_SCHEMA),
        )
    )
    with shuffle_cleanup(spark):
        index.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an index written by :func:`write_archives`, resolving file paths against ``folder``."""
    folder = files.qualify_path(spark, folder)
    index = spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )
    return index.withColumn("file", F.concat(F.lit(f"{folder}/archives/"), "file"))


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Index a folder's ``.warc.gz`` files in a single scan, regardless of which tool wrote them."""
    paths = [
        path for path in files.list_children(spark, folder) if path.endswith(".warc.gz")
    ]
    paths_df = create_local_table(
        spark, enumerate(sorted(paths)), "number int, file string"
    )
    return paths_df.repartitionById(max(1, len(paths)), "number").mapInArrow(
        _scan, from_arrow_schema(INDEX_SCHEMA)
    )


def read_records(
    index: DataFrame, max_gap: int = 64 * 1024, max_read: int = 8 * _MEGABYTE
) -> DataFrame:
    """Read the record referenced by each index row into a DataFrame with ``RECORDS_SCHEMA``.

    Rows are range-partitioned and sorted by file and offset. Records at most ``max_gap`` bytes
    apart are coalesced into one read of up to ``max_read`` bytes. All columns come from the
    archives, and a corrupt record or digest mismatch fails the read. Revisits have a null payload;
    see :func:`resolve_revisits`. Rows with a null file, offset or length are skipped.
    """
    locations = index.select("file", "offset", "length").dropna()
    # Size partitions by the archive bytes to read; Spark would size them by the small index rows.
    total_bytes = locations.agg(F.sum("length")).first()[0] or 1
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(total_bytes / _TASK_BYTES),
        min(parallelism, math.ceil(total_bytes / max_read)),
    )
    return (
        locations.repartitionByRange(n_partitions, "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(
            partial(_read_record_batches, max_gap, max_read),
            from_arrow_schema(RECORDS_SCHEMA),
        )
    )


def resolve_revisits(records: DataFrame, *column_names: str) -> DataFrame:
    """Fill the given columns of each revisit from a response in ``records`` with the same digest."""
    responses = records.where("record_type = 'response'").select(
        F.col("payload_digest").alias("key"),
        F.struct(*map(column, column_names)).alias("values"),
    )
    is_revisit = F.col("record_type") == "revisit"
    return annotate_from(
        records,
        F.col("payload_digest"),
        top_n_per_key(responses, ["key"], ["key"], 1),
        lambda response: {
            name: F.when(is_revisit, response["values"][name]).otherwise(column(name))
            for name in column_names
        },
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(start, end)`` byte ranges so that each group can be fetched in one read."""
    group = []
    for start, end in ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_read):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"")
        if len(buffer) >= _BATCH_ROWS or buffered_bytes >= 8 * _MEGABYTE:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _write(
    folder: str,
    moment: str,
    file_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = iter_rows(chunk_batches(batches, "payload"))
    for first_page in pages:
        entries = _write_file(
            chain([first_page], pages), folder, moment, file_bytes, level
        )
        yield from _to_record_batches(entries, INDEX_SCHEMA)


def _write_file(
    pages: Iterator[dict], folder: str, moment: str, file_bytes: int, level: int
) -> Iterator[dict]:
    """Write pages to a temporary file until it reaches ``file_bytes``; rename it on completion."""
    fs, path = files.resolve_arrow_path(folder)
    fs.create_dir(path)
    filename = f"{uuid.uuid4().hex}.warc.gz"
    warcinfo_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": warc_records.record_id(filename),
        "WARC-Date": moment,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    warcinfo_block = b"software: panelcast\r\nformat: WARC File Format 1.1\r\n"
    with fs.open_output_stream(f"{path}/{filename}.open", None, _MEGABYTE) as stream:
        offset = stream.write(
            warc_records.compress_record(warcinfo_fields, warcinfo_block, level)
        )
        for page in pages:
            fields, block = _build_record(page, moment)
            length = stream.write(warc_records.compress_record(fields, block, level))
            yield {
                **{key: page[key] for key in ("page_id", "url", "payload_digest")},
                "record_type": fields["WARC-Type"],
                "refers_to": fields.get("Refers-To-Page-ID"),
                "file": filename,
                "offset": offset,
                "length": length,
            }
            offset += length
            if offset >= file_bytes:
                break
    fs.move(f"{path}/{filename}.open", f"{path}/{filename}")


def _build_record(page: dict, moment: str) -> tuple[dict, bytes]:
    """Build the WARC header fields and content block for a page."""
    digest = page["payload_digest"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": warc_records.record_id(page["page_id"], page["url"], digest),
        "WARC-Date": moment,
        "WARC-Target-URI": warc_records.target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = warc_records.build_http_header(len(page["payload"]))
    if not original:
        return fields, http_header + page["payload"]
    revisit_fields = {
        "WARC-Profile": warc_records.REVISIT_PROFILE,
        "WARC-Refers-To": warc_records.record_id(
            original["page_id"], original["url"], digest
        ),
        "WARC-Refers-To-Target-URI": warc_records.target_uri(original["url"]),
        "WARC-Refers-To-Date": moment,
        "Refers-To-Page-ID": original["page_id"],
    }
    return fields | revisit_fields, http_header


def _record_metadata(record: warc_records.Record) -> dict:
    digest = record.payload_digest
    if record.stated_digest not in (None, digest):
        raise ValueError(
            f"Record {record.fields.get('warc-record-id')} contradicts its digest."
        )
    return {
        "page_id": record.number("page-id"),
        "url": record.fields.get("warc-target-uri"),
        "record_type": record.fields.get("warc-type"),
        "payload_digest": digest,
        "refers_to": record.number("refers-to-page-id"),
    }


def _read_record_batches(
    max_gap: int, max_read: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_file_records(file: str, entries: Iterable[dict]) -> Iterator[dict]:
        fs, path = files.resolve_arrow_path(file)
        ranges = (
            (entry["offset"], entry["offset"] + entry["length"]) for entry in entries
        )
        with fs.open_input_file(path) as archive:
            for group in coalesce_ranges(ranges, max_gap, max_read):
                base_offset = group[0][0]
                data = memoryview(
                    archive.read_at(group[-1][1] - base_offset, base_offset)
                )
                for start, end in group:
                    record = warc_records.decompress(
                        data[start - base_offset : end - base_offset]
                    )
                    yield _record_metadata(record) | {"payload": record.payload}

    for file, entries in groupby(iter_rows(batches), itemgetter("file")):
        yield from _to_record_batches(read_file_records(file, entries), RECORDS_SCHEMA)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in map(itemgetter("file"), iter_rows(batches)):
        fs, path = files.resolve_arrow_path(file)
        with fs.open_input_stream(path, compression=None) as stream:
            entries = (
                _record_metadata(warc_records.parse(data))
                | {"file": file, "offset": offset, "length": length}
                for offset, length, data in _iter_gzip_members(stream)
            )
            yield from _to_record_batches(entries, INDEX_SCHEMA)


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or stream.read(64 * 1024):
        decompressor = zlib.decompressobj(warc_records.GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(64 * 1024)):
                raise ValueError("The archive ends inside a record.")
            parts.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(parts)
        offset += length
