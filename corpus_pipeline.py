"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage and the data directory. All
stages preserve their input columns except the last, which returns packed document chunks.

Nulls in any column, empty and very long texts, ties, duplicate rows and empty tables are handled as
documented by each operator. Extra columns pass through unchanged, regardless of their names.

Run it as ``python corpus_pipeline.py --data-dir TABLES --workspace RESULTS``, or with spark-submit.
"""

import argparse
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import language, mixing, packing, queries, substrings
from panelcast.llm.near_duplicates import drop_near_duplicates
from panelcast.session import build_session
from panelcast.sources.scratch import new_folder, shuffle_cleanup, short_lived
from panelcast.sources.tables import read_table, write_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Train a language classifier on the labeled documents and drop texts in unknown languages.

    If ``wanted`` lists languages, texts detected as any other language are dropped regardless of
    their labels. Null texts and texts with no letters are always dropped. If no document is
    labeled, only those are dropped.
    """
    classify = partial(
        language.identify_language,
        model=language.train_language_model(docs),
        wanted=wanted,
    )
    return _run_stage(docs, lambda df: classify(df).filter("accepted"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap of five-word shingles), keeping the first of each group.

    Duplicate rows collapse to one. Texts with no words never count as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings of 50 or more words and update ``n_chars``.

    Documents that lose all their words are dropped. Those that had no words are left unchanged.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        df = substrings.deduplicate_substrings(df, length=50)
        n_chars = F.expr("if(n_removed > 0, length(text), n_chars)")
        return df.withColumn("n_chars", n_chars).filter(
            "n_removed < n_words OR n_words = 0"
        )

    return _run_stage(docs, deduplicate)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources with weights 5, 2, 1, 5, ..., assigned in name order with nulls last.

    Each document appears zero to three times and keeps its ID. Documents with no words are dropped.
    """
    return _run_stage(
        docs,
        lambda df: mixing.explode_epochs(
            mixing.mix_sources(df, queries.SOURCE_WEIGHTS).documents
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into 4096-token sequences."""
    tokenizer_path = queries.tokenizer_file()
    chunks = packing.pack_documents(
        docs, tokenizer_path, queries.END_ID, queries.SEQUENCE_TOKENS
    )
    return queries.piece_digests(chunks, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sequence_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    workspace: str | None = None,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet under ``workspace`` and read back by the next stage.
    A rerun on the same workspace resumes after the completed stages. Existing output is never
    deleted: rerunning a stage writes a new version. Without a workspace, output goes to scratch
    space and is retained until the application exits. ``languages`` lists the languages to keep
    and defaults to all labeled languages.
    """
    workspace = workspace or new_folder(spark, "corpus")
    docs = queries.read_documents(spark, sf_dir)
    resuming = True
    for name, stage in STAGES:
        path = f"{workspace}/{name}"
        stage_output = read_table(spark, path) if resuming else None
        resuming = stage_output is not None
        if not resuming:
            options = {"wanted": languages} if stage is keep_known_languages else {}
            with short_lived(spark), shuffle_cleanup(spark):
                stage_output = write_table(
                    stage(spark, docs, sf_dir, **options), path, by_season=False
                )
        docs = stage_output
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print chunk, sequence and token counts."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--workspace", required=True, help="folder for the result of each stage"
    )
    parser.add_argument(
        "--languages", nargs="+", help="languages to keep; by default all"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    chunks = run(spark, args.data_dir, args.workspace, args.languages)
    counts = chunks.agg(
        F.count("*"), F.count_distinct("sequence_id"), F.sum("length")
    ).first()
    print(f"{counts[0]} pieces in {counts[1]} sequences, {counts[2] or 0} tokens")


def _run_stage(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform, temporarily renaming extra columns to avoid name collisions."""
    extra_columns = [name for name in docs.columns if name not in DOCUMENT_COLUMNS]
    aliases = {name: f"extra_{i}" for i, name in enumerate(extra_columns)}
    aliased_columns = [aliases.get(name, name) for name in docs.columns]
    return (
        transform(docs.toDF(*aliased_columns))
        .select(*aliased_columns)
        .toDF(*docs.columns)
    )


if __name__ == "__main__":
    main()
