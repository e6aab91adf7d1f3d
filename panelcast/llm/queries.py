"""Queries that run each operator with production settings on the full tables in a directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    chat,
    collocations,
    language,
    mixing,
    packing,
    quality,
    sharding,
    spelling,
    substrings,
    urls,
    warc,
)
from panelcast.llm.chat_layouts import to_json_records
from panelcast.llm.de_bruijn import build_graph
from panelcast.llm.minhash import SimilarityConfig
from panelcast.llm.near_duplicates import group_near_duplicates
from panelcast.llm.rows import text_or_empty
from panelcast.llm.words import split_words
from panelcast.operators.joins import join_dimension
from panelcast.sources.scratch import materialize, new_folder, create_local_table

SEQUENCE_TOKENS = 4096
END_ID = 1
SHARDS = 40
SOURCE_WEIGHTS = mixing.cycled_weights([5, 2, 1])
PHRASES_PER_LANGUAGE = 2000

# List-derived labels are noise-free, so a mined rule below this confidence is incorrect.
URL_CONFIDENCE = 0.99

# Explicit (host, path, verdict) rules that take precedence over mined rules.
URL_RULES = (
    ("net", "/", urls.BLOCK),
    ("example.net", "/en/", urls.ALLOW),
    ("example.com", "/de/", urls.BLOCK),
    ("org", "/fr/", urls.ALLOW),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the packing tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans; return each document's word counts and remaining-text hash."""
    deduped = substrings.deduplicate_substrings(
        read_documents(spark, data_dir), length=20
    )
    text = F.array_join(split_words(text_or_empty("text")), " ")
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2(text, 256).alias("kept_sha256")
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality counts and rule results per document, flagging short or repetitive ones."""
    evaluated = quality.apply_rules(read_documents(spark, data_dir))
    count_signals = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_rules = F.lit(["too_short", "repeated_phrases"])
    return evaluated.select(
        "doc_id",
        *(f"signals.{name}" for name in count_signals),
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, at 80% word-bigram similarity."""
    similarity = SimilarityConfig(shingle_words=2, threshold=0.8)
    grouped = group_near_duplicates(read_documents(spark, data_dir), similarity)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def piece_digests(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each packed piece's position, a checksum of its token ids, and ``extra_columns``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        *extra_columns,
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token training sequences and return each piece's position."""
    docs = read_documents(spark, data_dir)
    tokenizer_path = tokenizer_file(tokenizer_dir)
    return piece_digests(
        packing.pack_documents(docs, tokenizer_path, END_ID, SEQUENCE_TOKENS)
    )


def run_rendezvous_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 40 shards, and its shard after adding one."""
    text = text_or_empty("text").cast("binary")
    manifest = materialize(
        read_documents(spark, data_dir).select(
            "doc_id",
            (F.octet_length(text).cast("long") + 16).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.lit("key").alias("law"),
        )
    )
    new_shard = sharding.shard_of(F.col("doc_id"), SHARDS + 1)
    return sharding.assign_shards(manifest, SHARDS).withColumn("grown_shard", new_shard)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights cycling 5, 2, 1 in name order."""
    mix = mixing.mix_sources(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    documents = mix.documents.select("doc_id", "source", "size", "copies")
    return join_dimension(documents, mix.sources, ["source"]).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte", "accepted"
    )


def run_warc_round_trip(
    spark: SparkSession, data_dir: str, warc_dir: str | None = None
) -> DataFrame:
    """Archive all pages in ``warc_dir`` (default: scratch space) and read back their metadata."""
    index = warc.write_archives(
        read_pages(spark, data_dir), warc_dir or new_folder(spark, "warc")
    )
    records = warc.read_records(index).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return warc.resolve_revisits(materialize(records), "payload_bytes")


def run_url_filter(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None
) -> DataFrame:
    """Classify each page with ``URL_RULES``, falling back to rules mined from labelled URLs.

    ``labels`` has a ``url`` and an ``unwanted`` flag. It defaults to weak labels for the pages.
    """
    pages = read_pages(spark, data_dir)
    manual_rules = create_local_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    labels = urls.assign_weak_labels(pages, manual_rules) if labels is None else labels
    mined_rules = urls.mine_rules(labels, min_confidence=URL_CONFIDENCE)
    classified = urls.classify_urls(pages, manual_rules, mined_rules)
    mined_rule = F.array_join("mined_rule", " ").alias("mined_rule")
    return classified.select("page_id", "host", "path", "rule", "verdict", mined_rule)


def run_phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of 2-5 words with at least 100 occurrences."""
    graph = build_graph(read_documents(spark, data_dir), longest=5, min_count=100)
    ranked = collocations.get_top_phrases(
        collocations.score_phrases(graph), PHRASES_PER_LANGUAGE
    )
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's training text and the spans of its assistant turns."""
    records = to_json_records(read_conversations(spark, data_dir), "conv_id", "turn")
    return chat.format_chats(chat.collect_turns(records))


def run_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map repeated words of at least seven letters to a much more frequent spelling, if any."""
    words = spelling.extract_words(read_documents(spark, data_dir), spelling.MIN_LENGTH)
    return spelling.group_variants(spelling.count_words(words))
