"""Tests for reading directories with many small CSV files."""

from panelcast.sources import csv_records


def test_small_files_are_packed_into_few_partitions(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    partition_counts = []
    original_materialize = csv_records.materialize
    session.conf.unset("spark.sql.files.openCostInBytes")
    for i in range(200):
        (tmp_path / f"{i}.csv").write_text("a\n1\n")

    def materialize_spy(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_materialize(df)

    monkeypatch.setattr(csv_records, "materialize", materialize_spy)
    assert csv_records.read_records(session, str(tmp_path)).rows.count() == 400
    assert partition_counts[0] <= 3
