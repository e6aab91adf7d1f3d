"""Intermediate tables, written to the cluster's shared folder so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.session import preferring
from panelcast.sources import files
from panelcast.sources.bucketed import BucketSpec, write_bucketed

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Size limits for holding a summary in memory and broadcasting it.
PIN_ROWS = 50_000
BROADCAST_MAX_BYTES = 16 * 1024 * 1024

# Parquet buffers hundreds of rows by default, which uses too much memory for megabyte-sized rows.
_PACKED_WRITE_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
    "parquet.enable.dictionary": False,
}
_DEFAULT_WRITE_OPTIONS = {"compression": "zstd"}

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    return f"{_scope.get() or _run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _run_folder(spark: SparkSession) -> str:
    key = (spark.sparkContext.applicationId, shared_folder(spark))
    with _run_folders_lock:
        if key not in _run_folders:
            folder = f"{key[1]}/panelcast-{uuid.uuid4().hex}"
            files.make_temp_folder(spark, folder)
            _run_folders[key] = folder
    return _run_folders[key]


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this context when it exits."""
    with files.temporary_folder(spark, new_folder(spark, "scope")) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each query in this context as soon as the query finishes.

    Otherwise the files stay on the executors' disks until garbage collection triggers their
    cleanup. A value already configured on the session takes precedence.
    """
    return preferring(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def _store(
    rows: DataFrame, path: str, packed: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    spark = rows.sparkSession
    options = _PACKED_WRITE_OPTIONS if packed else _DEFAULT_WRITE_OPTIONS
    with shuffle_cleanup(spark):
        rows.write.options(**options).parquet(path, partitionBy=list(by) or None)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, packed: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Parquet allows column pruning on later reads. Set ``packed`` when rows hold large binary
    values. The output is partitioned by the ``by`` columns.
    """
    return _store(rows, new_folder(rows.sparkSession, "table"), packed, by)


def materialize_in_buckets(rows: DataFrame, layout: BucketSpec) -> DataFrame:
    """Like :func:`materialize`, but bucketed so that windows and joins on the key avoid a shuffle."""
    spark = rows.sparkSession
    with shuffle_cleanup(spark):
        return write_bucketed(
            rows, new_folder(spark, "table"), layout, **_DEFAULT_WRITE_OPTIONS
        ).rows


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate tables it created."""
    path = new_folder(spark, "table")
    with short_lived(spark):
        return _store(build(), path)


def materialize_summary(rows: DataFrame) -> DataFrame:
    """Materialize a summary; hold it in memory if within ``PIN_ROWS`` and ``BROADCAST_MAX_BYTES``."""
    materialized_df = materialize(rows)
    head = materialized_df.coalesce(1).limit(PIN_ROWS + 1).toArrow()
    if head.num_rows > PIN_ROWS or head.nbytes > BROADCAST_MAX_BYTES:
        return materialized_df
    return rows.sparkSession.createDataFrame(head, materialized_df.schema)


def broadcast_if_small(summary_df: DataFrame) -> DataFrame:
    """Broadcast a :func:`materialize_summary` result if it was small enough to hold in memory."""
    return F.broadcast(summary_df) if summary_df.isLocal() else summary_df


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize a summary to join to a large table, broadcasting it if small to avoid a shuffle."""
    return broadcast_if_small(materialize_summary(rows))


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
