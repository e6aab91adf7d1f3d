import random
from collections import Counter

import pytest

import corpus_pipeline
from panelcast.llm import queries
from panelcast.sources.scratch import materialize, create_local_table
from panelcast.sources.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import generate_words, words
from tests.llm.test_language import ENGLISH, GERMAN
from tests.support import get_file_mtimes

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def texts():
    """Return clean texts (0-9), then duplicates and edge cases the stages must filter or handle."""
    rng = random.Random(9)
    clean = [generate_words(rng, 300) for _ in range(10)]
    injected = [
        clean[0],
        clean[1][:150] + ["changed"] + clean[1][151:],
        generate_words(rng, 100) + clean[2][40:100] + generate_words(rng, 100),
        clean[3][:100],
        generate_words(rng, 50_000),
    ]
    return [*(" ".join(text) for text in clean + injected), "1 2 3", "", None]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [
        (doc_id, text, "en", f"source {doc_id % 2}", text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[5], (None, "w1 w2 w3", None, None, None)]
    extra_cols = (
        "accepted",
        "score",
        "n_words",
        "repeats",
        "copies",
        "epoch",
        "extra_0",
    )
    return materialize(
        corpus.add_conflicting_columns(
            create_local_table(spark, rows, COLUMNS), *extra_cols
        )
    )


def run_stage(spark, name, docs):
    result_df = STAGES[name](spark, docs, "")
    assert result_df.dtypes == docs.dtypes
    assert corpus.get_executed_plan(result_df).count("ArrowEvalPython") <= 1
    corpus.assert_conflicting_columns_preserved(rows := result_df.collect())
    return rows


def test_drops_texts_with_no_detected_language(spark, docs):
    id_counts = Counter(row.doc_id for row in run_stage(spark, "language_id", docs))
    assert id_counts == Counter([*range(15), 5, None])


def test_drops_unwanted_language_with_or_without_label(spark):
    samples = [
        (ENGLISH, "en"),
        (GERMAN, "de"),
        ("the garden", None),
        ("der garten", None),
    ]
    rows = [
        (doc_id, text, lang, None, None) for doc_id, (text, lang) in enumerate(samples)
    ]
    filtered_df = STAGES["language_id"](
        spark, create_local_table(spark, rows, COLUMNS), "", wanted=["en"]
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 2]


def test_near_dedup_keeps_one_document_per_cluster(spark, docs):
    id_counts = Counter(row.doc_id for row in run_stage(spark, "near_dedup", docs))
    assert id_counts == Counter({*range(18), None} - {10, 11})


def test_substring_dedup_removes_duplicate_passages(spark, docs, texts):
    actual = {row.doc_id: row for row in run_stage(spark, "substring_dedup", docs)}
    assert actual.keys() == {*range(18), None} - {10, 13}
    assert (actual[11].text, actual[11].n_chars) == ("changed ", 8)
    assert words(actual[12].text) == words(texts[12])[:100] + words(texts[12])[160:]
    assert all(
        actual[doc_id].text == texts[doc_id] for doc_id in [*range(10), *range(14, 18)]
    )


def test_small_source_is_upsampled_and_every_copy_is_packed(spark, docs):
    mixed_rows = run_stage(spark, "source_mixing", docs)
    copies = Counter(row.doc_id for row in mixed_rows)
    assert (copies[1], copies[5], copies[None], copies[14], copies[16]) == (
        3,
        6,
        3,
        1,
        0,
    )
    pieces = STAGES["sequence_packing"](
        spark, spark.createDataFrame(mixed_rows, docs.schema), ""
    )
    assert Counter(row.doc_id for row in pieces.filter("piece = 0").collect()) == copies


def test_edge_case_rows_are_packed(spark, docs):
    pieces = STAGES["sequence_packing"](spark, docs, "")
    assert pieces.filter("piece = 0").count() == docs.count()


def test_all_stages_handle_empty_table(spark, tmp_path):
    create_local_table(spark, [], COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_stages_are_chained_and_rerun_resumes_from_checkpoint(
    spark, small_data, tmp_path, capsys
):
    pieces = corpus_pipeline.run(spark, small_data, str(tmp_path)).collect()
    input_ids = {
        row.doc_id for row in queries.read_documents(spark, small_data).collect()
    }
    for name in STAGES:
        output_ids = {
            row.doc_id for row in read_table(spark, str(tmp_path / name)).collect()
        }
        assert output_ids and output_ids <= input_ids
        input_ids = output_ids

    mixing_mtimes = get_file_mtimes(tmp_path / "source_mixing")
    incomplete_dir = tmp_path / "sequence_packing" / "edition-1"
    (incomplete_dir / "_COMPLETE").unlink()
    incomplete_mtimes = get_file_mtimes(incomplete_dir)
    assert len(corpus_pipeline.run(spark, small_data, str(tmp_path)).collect()) == len(
        pieces
    )
    assert get_file_mtimes(tmp_path / "source_mixing") == mixing_mtimes
    assert get_file_mtimes(incomplete_dir) == incomplete_mtimes
    assert incomplete_dir.with_name("edition-2").exists()

    completed_mtimes = get_file_mtimes(tmp_path)
    corpus_pipeline.main(["--data-dir", small_data, "--workspace", str(tmp_path)])
    assert capsys.readouterr().out.startswith(f"{len(pieces)} pieces")
    assert get_file_mtimes(tmp_path) == completed_mtimes
