"""Tests that filtering a CSV table does not parse its rows repeatedly."""

from panelcast.sources.csv_files import read_csv


def test_multi_column_filter_does_not_reparse_lines(spark, tmp_path, capsys):
    (tmp_path / "rows.csv").write_text("a,b,c\n1,2,3\n4,5,6\n")
    df = read_csv(spark, str(tmp_path / "rows.csv"), dict.fromkeys("abc", "int"))
    filtered_df = df.filter("a > 1 AND b > 1 AND c > 1")

    def count_split_calls(query_df):
        query_df.explain()
        return capsys.readouterr().out.count("split(")

    assert count_split_calls(filtered_df) == count_split_calls(df) > 0
    assert filtered_df.collect() == [(4, 5, 6)]
