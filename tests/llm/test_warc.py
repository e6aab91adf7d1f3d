import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from panelcast.llm import queries, warc
from panelcast.llm.definitions import WARC_RECORDS_SQL
from panelcast.sources.scratch import create_local_table
from tests.llm import corpus
from tests.llm.corpus import collect_by_id
from tests.support import collect_sorted_rows

COLUMNS = "page_id long, url string, html string"

# Synthetic pages. Some embed fake record boundaries or headers, which must not be parsed as real.
PAGES = [
    (9, "https://a.example/9", "é" * 50),
    (2, "https://a.example/2", "é" * 50),
    (5, None, "é" * 50),
    (3, "https://b.example/ü x", "s" * 99),
    (4, "https://b.example/\r\nWARC-Type: forged", "s" * 99),
    (6, "", None),
    (7, "https://c.example/", ""),
    (8, "https://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (1, "https://e.example/", "".join(map(str, range(800_000)))),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("archives") / "with space"


@pytest.fixture(scope="module")
def index(spark, folder):
    pages = corpus.add_conflicting_columns(
        create_local_table(spark, PAGES, COLUMNS), "payload", "original"
    )
    return warc.write_archives(pages, str(folder), file_bytes=1_000)


def test_round_trip(index):
    records = warc.read_records(index)
    assert collect_sorted_rows(
        records.filter("payload IS NULL"), "page_id", "record_type", "refers_to"
    ) == [
        (5, "revisit", 2),
        (9, "revisit", 2),
    ]
    actual = collect_by_id(warc.resolve_revisits(records, "payload"), "page_id")
    index_entries = collect_by_id(index, "page_id")
    assert len(actual) == len(PAGES)
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        assert actual[page_id].payload == payload
        assert actual[page_id].payload_digest == hashlib.sha256(payload).hexdigest()
        assert index_entries[page_id].url == url
    assert (actual[3].url, actual[5].url) == (
        "https://b.example/%C3%BC%20x",
        "about:blank",
    )


def test_index_points_to_valid_warc_records(index, folder):
    assert len(list(folder.glob("archives/*.warc.gz"))) > 2
    for entry in index.collect():
        archive_bytes = Path(entry.file.removeprefix("file:")).read_bytes()
        assert gzip.decompress(archive_bytes).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        record = gzip.decompress(
            archive_bytes[entry.offset : entry.offset + entry.length]
        )
        header, _, body = record.partition(b"\r\n\r\n")
        assert header.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        assert (
            body[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )


def test_archive_scan_rebuilds_index(spark, index, folder):
    rebuilt_index = warc.index_archives(spark, str(folder / "archives"))
    assert collect_sorted_rows(
        rebuilt_index.filter("record_type != 'warcinfo'").drop("url")
    ) == collect_sorted_rows(index.drop("url"))


@pytest.mark.parametrize("max_gap, max_read", [(0, 1), (10**6, 10**8)])
def test_reads_only_selected_records(index, max_gap, max_read):
    selected_df = index.filter("page_id IN (2, 3, 8)").union(
        index.filter("page_id = 3")
    )
    records = warc.read_records(selected_df, max_gap, max_read)
    assert collect_sorted_rows(records, "page_id") == [(2,), (3,), (3,), (8,)]


def test_coalesces_nearby_ranges_up_to_max_read():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 80), (80, 90), (90, 500)]
    assert list(warc.coalesce_ranges(ranges, max_gap=5, max_read=50)) == [
        [(0, 10), (10, 20), (25, 30)],
        [(36, 40), (40, 80)],
        [(80, 90)],
        [(90, 500)],
    ]


def test_reading_truncated_record_raises(index):
    with pytest.raises(PythonException, match="gzip member"):
        warc.read_records(index.withColumn("length", F.col("length") - 1)).collect()


def test_handles_null_ids_and_duplicate_rows(spark, tmp_path):
    rows = [(None, "u", "x" * 100), (4, "b", "x" * 100), *[(4, "a", "x" * 100)] * 2]
    index = warc.write_archives(create_local_table(spark, rows, COLUMNS), str(tmp_path))
    assert collect_sorted_rows(
        warc.read_records(index), "page_id", "url", "record_type", "refers_to"
    ) == [
        (None, "u", "revisit", 4),
        *[(4, "a", "response", None)] * 2,
        (4, "b", "revisit", 4),
    ]


def test_empty_table(spark, tmp_path):
    index = warc.write_archives(create_local_table(spark, [], COLUMNS), str(tmp_path))
    assert index.collect() == warc.read_records(index).collect() == []
    assert warc.index_archives(spark, str(tmp_path / "archives")).collect() == []


def test_query_matches_sql(spark, medium_data):
    result_df = queries.run_warc_round_trip(spark, medium_data)
    corpus.assert_matches_sql(result_df, medium_data, WARC_RECORDS_SQL)


def test_query_matches_python_reference_on_edge_cases(spark, tmp_path):
    bodies = [*corpus.EDGE_CASE_TEXTS, *(html for _, _, html in PAGES)] * 2
    rows = [(page_id, None, html) for page_id, html in enumerate(bodies)]
    create_local_table(spark, rows[::-1], COLUMNS).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = []
    for page_id, html in enumerate(bodies):
        payload = (html or "").encode()
        first_id = bodies.index(html)
        type_and_ref = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id < page_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert (
        collect_sorted_rows(queries.run_warc_round_trip(spark, str(tmp_path)))
        == expected
    )
