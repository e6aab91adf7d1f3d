"""Read input tables as streams and write their micro-batches to a sink."""

import re
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import SMALL_SPLIT_SETTINGS, apply_default_settings
from panelcast.sources import files, schemas
from panelcast.sources.feeds import OPTIONAL_INPUTS, input_path
from panelcast.sources.scratch import short_lived


class TriggerConfig(NamedTuple):
    """Trigger settings for a stream. By default it processes all available data and then stops.

    ``files_per_batch`` splits a backlog into several micro-batches. With an ``interval``, such as
    "1 minute", the stream polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


class Sink(Protocol):
    """Tables under ``path`` that are updated incrementally from one or more input streams."""

    path: str

    def inputs(self, sources: "Arrivals") -> list[DataFrame]:
        """Return the input streams, restricted to the required rows and columns."""

    def apply(self, version: int, *batches: DataFrame) -> None:
        """Commit one micro-batch of each stream. A batch may be replayed after a restart."""

    def current(self) -> DataFrame:
        """Read the current result from the stored tables."""


class Arrivals(NamedTuple):
    """Streaming sources for the input tables in a data directory."""

    spark: SparkSession
    data_dir: str
    pace: TriggerConfig

    def of(self, table: str) -> DataFrame:
        reader = self.spark.readStream.schema(
            schemas.to_ddl(schemas.INPUT_COLUMNS[table])
        )
        # By default Spark skips a file that is a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if self.pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        path = input_path(self.data_dir, table)
        is_missing_optional = table in OPTIONAL_INPUTS and not files.exists(
            self.spark, path
        )
        if is_missing_optional or files.is_file(self.spark, path):
            # A file source needs an existing directory or a glob, which may match nothing yet.
            path = re.sub(r"(.)$", r"[\1]", path)
        return reader.parquet(path)


def run_stream(
    spark: SparkSession,
    data_dir: str,
    sink: Sink,
    trigger_config: TriggerConfig = TriggerConfig(),
    output_mode: str = "append",
) -> DataFrame:
    """Run a sink from its last checkpoint and return its result when the stream ends.

    For a sink with an aggregated input, set ``output_mode`` to 'update' to get the changed groups.
    """
    apply_default_settings(spark, SMALL_SPLIT_SETTINGS)
    streams = sink.inputs(Arrivals(spark, data_dir, trigger_config))
    struct_cols = [f"side_{index}" for index in range(len(streams))]
    # One query over the union gives all inputs a single checkpoint and a single batch order.
    combined_stream = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            stream.select(F.struct("*").alias(name))
            for stream, name in zip(streams, struct_cols)
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        input_batches = (
            batch_df.filter(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in struct_cols
        )
        with short_lived(spark):
            sink.apply(batch_id, *input_batches)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = combined_stream.writeStream.option(
        "checkpointLocation", f"{sink.path}/checkpoint"
    )
    query = (
        writer.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return sink.current()
