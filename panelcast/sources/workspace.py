"""The output folder for the jobs' stored tables and results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import editions
from panelcast.sources.scratch import new_folder
from panelcast.sources.tables import read_table, write_table


class StoredTable(NamedTuple):
    """A stored table, and whether this call ``built`` or ``reused`` it."""

    rows: DataFrame
    action: str


class Workspace:
    """Defines the output paths under one root folder.

    The root defaults to a new scratch folder, which is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_folder(spark, "workspace")
        self.features_csv = self.path("features.csv")
        self.predictions_csv = self.path("results", "predictions.csv")
        self.metrics_json = self.path("results", "metrics.json")
        self.importances_json = self.path("results", "feature_importance.json")
        self.forecasts = self.path("forecasts")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @contextmanager
    def new_edition(self, name: str) -> Iterator["Workspace"]:
        """Yield a workspace whose outputs atomically replace those under ``name`` on exit."""
        with editions.new_edition(self.spark, self.path(name)) as version_path:
            yield Workspace(self.spark, version_path)

    def edition(self, name: str) -> "Workspace | None":
        """Return the current version of the outputs under ``name``; None if no run has completed."""
        version_path = editions.current_version_path(self.spark, self.path(name))
        return Workspace(self.spark, version_path) if version_path else None

    def store(
        self,
        name: str,
        build: Callable[[], DataFrame],
        force: bool = False,
        rebalance: bool = True,
    ) -> StoredTable:
        """Return the table stored under ``name``, building it only if missing or ``force`` is set.

        Tables are cached by name only, so changes to the output of ``build`` do not invalidate them.
        """
        path = self.path("stores", name)
        existing_df = None if force else read_table(self.spark, path)
        if existing_df is not None:
            return StoredTable(existing_df, "reused")
        return StoredTable(write_table(build(), path, rebalance=rebalance), "built")
