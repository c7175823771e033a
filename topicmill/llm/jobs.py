"""Jobs that run the corpus operators on a Parquet table and write a new one. Inputs may have extra columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill.llm import (
    chat,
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
from topicmill.llm.tables import BENCHMARK, CONVERSATIONS, PAGES


def shard(
    spark: SparkSession,
    documents: str,
    output: str,
    max_bytes: int = sharding.SHARD_BYTES,
) -> DataFrame:
    """Write documents as size-limited shards and return a summary of each shard."""
    sharded = sharding.write_shards(spark.read.parquet(documents), output, max_bytes)
    return sharded.groupBy("shard", "shard_depth", "shard_bytes").count()


def apply_rules(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Write documents with their quality rule results and return the rejection count per rule."""
    return (
        _write_and_reload(
            quality_rules.apply_rules(spark.read.parquet(documents)), output
        )
        .groupBy("rejected_by")
        .count()
    )


def train_classifier(
    spark: SparkSession,
    documents: str,
    labels: str,
    model: str,
    label: str = "quality",
    max_examples: int = quality_classifier.MAX_EXAMPLES,
    max_bytes: int = quality_classifier.MAX_EXAMPLE_BYTES,
) -> None:
    """Train a binary classifier on a size-limited sample of the labelled documents and save the model."""
    tables = spark.read.parquet(documents), spark.read.parquet(labels)
    quality_classifier.fit(*tables, label, max_examples, max_bytes).save(spark, model)


def keep_by_score(
    spark: SparkSession,
    documents: str,
    model: str,
    output: str,
    threshold: float = quality_classifier.MIN_KEEP_SCORE,
) -> None:
    """Write the documents that a saved classifier scores at or above the threshold."""
    _write_and_reload(
        quality_classifier.QualityModel.load(spark, model).keep(
            spark.read.parquet(documents), threshold
        ),
        output,
    )


def deduplicate(
    spark: SparkSession,
    documents: str,
    output: str,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> None:
    """Write one document per cluster of exact and near duplicates.

    The defaults detect duplicates with up to 2% of their words changed. A threshold of 0.5 raises that to 6%.
    """
    similarity = near_duplicates.SimilarityConfig.at(threshold, shingle_words)
    _write_and_reload(
        near_duplicates.deduplicate(spark.read.parquet(documents), similarity), output
    )


def remove_repeats(
    spark: SparkSession,
    documents: str,
    output: str,
    length: int = repeated_text.MIN_LENGTH,
) -> None:
    """Remove repeated substrings of at least ``length`` bytes and write the documents."""
    _write_and_reload(
        repeated_text.remove_repeats(spark.read.parquet(documents), length), output
    )


def remove_repeated_words(
    spark: SparkSession,
    documents: str,
    output: str,
    words: int = repeated_windows.WINDOW_WORDS,
) -> None:
    """Remove repeated word n-grams of length ``words``, keeping the first occurrence, and write the documents."""
    _write_and_reload(
        repeated_windows.remove_repeated_windows(spark.read.parquet(documents), words),
        output,
    )


def audit_sources(
    spark: SparkSession,
    documents: str,
    output: str,
    min_documents: int = 10,
    top_terms: int = 10,
) -> DataFrame:
    """Write each source's overrepresented terms and divergence from same-language sources; return the most divergent."""
    report = _write_and_reload(
        source_divergence.audit_source_divergence(
            spark.read.parquet(documents), min_documents, top_terms
        ),
        output,
    )
    return report.filter("part = 'pair' AND rank = 1").orderBy("value", ascending=False)


def learn_codebooks(
    spark: SparkSession,
    embeddings: str,
    model: str,
    parts: int = vector_codes.PARTS,
    rounds: int = vector_codes.ROUNDS,
) -> None:
    """Train and save codebooks that quantize an embedding to one byte per subvector."""
    vector_codes.fit(spark.read.parquet(embeddings), parts=parts, rounds=rounds).save(
        spark, model
    )


def compress_embeddings(
    spark: SparkSession, embeddings: str, model: str, output: str
) -> None:
    """Replace each embedding with its code and quantization error, and write the result."""
    _write_and_reload(
        vector_codes.Codebooks.load(spark, model)
        .encode(spark.read.parquet(embeddings))
        .drop("embedding"),
        output,
    )


def restore_embeddings(
    spark: SparkSession, codes: str, model: str, output: str
) -> None:
    """Replace each code with its reconstructed embedding and write the result."""
    embedding = vector_codes.Codebooks.load(spark, model).decode("code")
    _write_and_reload(
        spark.read.parquet(codes).withColumn("embedding", embedding).drop("code"),
        output,
    )


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> None:
    """Write the documents that do not match any benchmark item."""
    _write_and_reload(
        decontamination.remove_contaminated(
            spark.read.parquet(documents), BENCHMARK.read(spark, benchmark)
        ),
        output,
    )


def count_tokens(
    spark: SparkSession,
    documents: str,
    fields: tuple[str, ...] = ("text",),
    rule: str = "middle",
    ranks: str = "",
) -> DataFrame:
    """Concatenate and tokenize the given columns in each row, and return the total token count per column."""
    text, sections = token_counts.concat_fields_with_sections(fields)
    texts = spark.read.parquet(documents).select(
        text.alias("text"), sections.alias("sections")
    )
    with_counts = token_counts.count_tokens(texts, texts["sections"], rule, ranks)
    return (
        with_counts.selectExpr("inline(sections)")
        .groupBy("name")
        .sum("n_tokens", "n_crossing")
    )


def encode(spark: SparkSession, documents: str, output: str, model: str = "") -> None:
    """Replace each document's text with SentencePiece token ids and write the result."""
    _write_and_reload(
        sentence_pieces.encode(spark.read.parquet(documents), model), output
    )


def decode(spark: SparkSession, encoded: str, output: str, model: str = "") -> None:
    """Replace each document's token ids with the decoded text and write the result."""
    _write_and_reload(
        sentence_pieces.decode(spark.read.parquet(encoded), model).drop("ids"), output
    )


def format_chats(
    spark: SparkSession,
    conversations: str,
    output: str,
    tokens: int = 2048,
    count_column: str = "",
) -> None:
    """Write conversations as training windows, using up to a quarter of each window for overlapping history.

    Exact token counts from ``count_column`` pack the windows more tightly than the default byte-length upper bound.
    """
    turns = CONVERSATIONS.read(spark, conversations, "keep")
    budget = chat.TokenBudget(tokens, history_tokens=tokens // 4)
    _write_and_reload(
        chat.format_windows(
            turns, budget, turns[count_column] if count_column else None
        ),
        output,
    )


def archive_pages(
    spark: SparkSession, pages: str, archive: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write pages as WARC files with an index, and count the records by type."""
    return (
        warc.write_archive(PAGES.read(spark, pages), archive, min_revisit_bytes)
        .groupBy("record_type")
        .count()
    )


def extract_pages(
    spark: SparkSession, archive: str, output: str, where: str = "true"
) -> None:
    """Write the archive records whose index rows match a SQL predicate, reading only their byte ranges."""
    _write_and_reload(
        warc.read_records(archive, warc.read_index(spark, archive).filter(where)),
        output,
    )


def _write_and_reload(df: DataFrame, output: str) -> DataFrame:
    df.write.parquet(output)
    return df.sparkSession.read.parquet(output)


COMMANDS = (
    apply_rules,
    train_classifier,
    keep_by_score,
    deduplicate,
    remove_repeats,
    remove_repeated_words,
    decontaminate,
    audit_sources,
    learn_codebooks,
    compress_embeddings,
    restore_embeddings,
    count_tokens,
    encode,
    decode,
    shard,
    format_chats,
    archive_pages,
    extract_pages,
)
