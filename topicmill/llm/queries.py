"""Predefined queries that apply each corpus operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm import (
    decontamination,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_text,
    repeated_windows,
    sentence_pieces,
    sharding,
    source_divergence,
    token_counts,
    vector_codes,
    warc,
)
from topicmill.llm.columns import text_bytes
from topicmill.llm.tables import BENCHMARK, EMBEDDINGS, LABELS, PAGES
from topicmill.sources.tables import DOCUMENTS
from topicmill.sources.workspace import materialize, new_temp_location


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to size-bounded shards and read back each document's shard assignment."""
    sharded = sharding.write_shards(
        DOCUMENTS.load(spark, data_dir), new_temp_location(spark, "shards")
    )
    prefix = F.expr("substring(bin(shard), 2)").alias("hash_prefix")
    return sharded.select(
        "doc_id", _n_bytes(), "shard", prefix, "shard_depth", "shard_bytes"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    evaluated = quality_rules.apply_rules(_load_texts(spark, data_dir))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicated 200-byte substrings, and hash the remaining bytes."""
    return repeated_text.find_repeats(_load_texts(spark, data_dir)).select(
        "doc_id",
        _n_bytes(),
        F.expr(
            "aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed"
        ),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication retains it."""
    return near_duplicates.assign_classes(_load_texts(spark, data_dir)).select(
        "doc_id", "class_id", "kept"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best-aligned item for each."""
    docs = DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    return decontamination.flag_contaminated(
        docs, BENCHMARK.load(spark, data_dir)
    ).drop("text")


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, broken down by lead (first sentence) and body."""
    return token_counts.count_tokens(
        _load_texts(spark, data_dir), token_counts.split_lead_and_body()
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sections[0].stop AS lead_chars",
        "sections[0].n_tokens AS lead_tokens",
        "sections[1].n_tokens AS body_tokens",
        "sections[0].n_crossing + sections[1].n_crossing AS crossing_tokens",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back through the index and return each record's metadata."""
    archive_path = new_temp_location(spark, "archive")
    index = warc.write_archive(
        PAGES.load(spark, data_dir), archive_path, min_revisit_bytes=0
    )
    return warc.read_records(archive_path, index).selectExpr(
        "page_id",
        "CAST(length(payload) AS long) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "target_uri",
    )


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    return sentence_pieces.encode(
        _load_texts(spark, data_dir), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score every document, holding out 20% of the documents for evaluation."""
    docs = _load_texts(spark, data_dir)
    scored = quality_classifier.fit(docs, training_labels(spark, data_dir)).score(docs)
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences within each language, and each source's ten most overrepresented terms."""
    return source_divergence.audit_source_divergence(
        DOCUMENTS.load(spark, data_dir, spread=True)
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code, per-vector and per-label quantization errors, and a codebook digest."""
    embeddings = EMBEDDINGS.load(spark, data_dir, spread=True)
    codebooks = vector_codes.fit(embeddings)
    encoded = materialize(codebooks.encode(embeddings).drop("embedding"))
    return vector_codes.with_group_errors(encoded, "label", "label_error").selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.digest()}' AS codebooks_sha256",
    )


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by previously seen 20-word windows, and hash the remaining text."""
    deduplicated = repeated_windows.find_repeated_windows(_load_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return LABELS.load(spark, data_dir).filter(~_is_holdout())


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _n_bytes() -> Column:
    return F.length(text_bytes()).cast("long").alias("n_bytes")


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOCUMENTS.load(spark, data_dir, spread=True).select("doc_id", "text")
