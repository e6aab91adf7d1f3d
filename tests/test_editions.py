"""Tests for versioned writes of tables, CSV files and documents that leave earlier output intact."""

import pytest

from panelcast import cli
from panelcast.plans.exports import list_editions
from panelcast.sources.csv_files import write_csv
from panelcast.sources.scratch import create_local_table
from panelcast.sources.tables import read_table, write_table
from panelcast.sources.workspace import Workspace
from tests.support import collect_sorted_rows


def make_document_df(spark, text):
    return create_local_table(spark, [(text,)], "document string")


def collect_documents(df):
    return [row.document.strip() for row in df.collect()]


def make_failing_df(spark):
    return spark.range(1).selectExpr(
        "string(raise_error('stopped ' || id)) AS document"
    )


def test_list_editions_reports_state_of_each_version(spark, tmp_path, capsys):
    ws = Workspace(spark, tmp_path / "Jo's league")
    assert list_editions(spark, ws.root).isEmpty()
    for text in ("old", "new"):
        write_csv(make_document_df(spark, text), ws.predictions_csv)
    with ws.new_edition("models") as version:
        write_table(make_document_df(spark, "fit"), version.path("fits"))
    with pytest.raises(InterruptedError), ws.new_edition("models") as version:
        write_table(make_document_df(spark, "fit"), version.path("fits"))
        raise InterruptedError

    assert collect_sorted_rows(list_editions(spark, ws.root)) == [
        (output, number, state, ws.path(output, f"edition-{number}"))
        for output, number, state in [
            ("models", 1, "current"),
            ("models", 2, "unfinished"),
            ("results/predictions.csv", 1, "superseded"),
            ("results/predictions.csv", 2, "current"),
        ]
    ]
    cli.main(["list_editions", "--workspace", ws.root])
    assert ws.path("models", "edition-2") in capsys.readouterr().out
