"""Streaming ingestion of season files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.concurrency import run_concurrently
from panelcast.operators.ranking import get_latest_records
from panelcast.sources.season_files import FEED_COLUMNS, TIME_COLUMNS, ParsedFiles
from panelcast.sources.versioned import VersionedTable
from panelcast.streaming.runner import Arrivals

_LINE_ID_COLUMNS = {"file_id": "bigint", "line_no": "int"}
_EXTRA_COLUMNS = {"other_columns": "map<string, string>"}
_REPORT_SCHEMA = {
    "file_id": "bigint",
    "feed": "string",
    "league": "string",
    "season": "int",
    "status": "string",
    "n_good": "bigint",
    "n_bad": "bigint",
}


class SeasonFiles:
    """Sink that writes valid lines to per-feed tables, quarantines bad ones and reports per file.

    Redelivered files are deduplicated by ``file_id``, so the line tables can be append-only.
    """

    def __init__(self, spark: SparkSession, path: str):
        def create_lines_table(name: str, columns: dict[str, str]) -> VersionedTable:
            return VersionedTable(spark, f"{path}/{name}", _LINE_ID_COLUMNS | columns)

        self.spark, self.path = spark, path
        self.feeds = {
            feed: create_lines_table(feed, columns | _EXTRA_COLUMNS)
            for feed, columns in FEED_COLUMNS.items()
        }
        self.other_feeds = create_lines_table(
            "other_feeds", {"feed": "string"} | TIME_COLUMNS | _EXTRA_COLUMNS
        )
        self.bad_lines = create_lines_table(
            "bad_lines", {"feed": "string", "text": "string"}
        )
        self.report = VersionedTable(spark, f"{path}/files", _REPORT_SCHEMA)

    def inputs(self, sources: Arrivals) -> list[DataFrame]:
        return [sources.of("season_files")]

    def apply(self, version: int, batch_df: DataFrame) -> None:
        deduplicated_df = get_latest_records(batch_df, ["file_id"], ["fetched_at"])
        parsed = ParsedFiles(
            deduplicated_df.join(self.report.read(), "file_id", "left_anti")
        )
        outputs = [
            *((table, parsed.good_lines(feed)) for feed, table in self.feeds.items()),
            (self.other_feeds, parsed.lines_of_other_feeds()),
            (self.bad_lines, parsed.bad_lines()),
        ]
        run_concurrently(
            self.spark, *(partial(table.commit, df, version) for table, df in outputs)
        )
        # Commit the report last, so that a file is marked processed only once all its lines are stored.
        self.report.commit(parsed.report(), version)

    def current(self) -> DataFrame:
        return (
            self.report.read()
            .groupBy("feed", "season")
            .agg(
                F.expr("count(*) AS n_files"),
                F.expr("count_if(status = 'skipped') AS n_skipped"),
                F.expr("sum(n_good) AS n_good"),
                F.expr("sum(n_bad) AS n_bad"),
            )
        )
