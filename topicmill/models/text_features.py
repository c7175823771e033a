"""TF-IDF features as a standard Spark ML pipeline that any Spark application can load without this library."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.text import remove_stop_words
from topicmill.operators import tfidf
from topicmill.operators.frames import create_local_df
from topicmill.operators.skew import lookup_join
from topicmill.sources.workspace import materialize_with_metrics, release

# A Spark ML stage holds its whole vocabulary in memory, so cap both the term count and the measured size in bytes.
MAX_TERMS = 1 << 18
MAX_VOCABULARY_BYTES = 256 << 20

VECTOR_COLUMNS = ["counts", "weights", "features"]

# CountVectorizerModel rejects an empty vocabulary, so fall back to this term, which never occurs in a text.
_PLACEHOLDER_TERM = ""

# Spark's built-in tokenisers fail on null text and lower-case using the machine's locale.
_TOKENISE_SQL = r"""SELECT *, regexp_extract_all(
    CAST(lower(coalesce(text, '') COLLATE UNICODE) AS string), r'\p{L}{2,}', 0) AS terms FROM __THIS__"""


def fit(texts: DataFrame, max_terms: int = MAX_TERMS) -> PipelineModel:
    """Fit a pipeline that maps ``text`` to sparse ``counts``, TF-IDF ``weights`` and L2-normalised ``features``.

    The vocabulary comes from :func:`topicmill.operators.tfidf.vocabulary`, excluding English stop words. Unlike a
    fitted ``CountVectorizer``, it indexes equally frequent terms deterministically.
    """
    tokeniser = SQLTransformer(statement=_TOKENISE_SQL)
    tokens = tokeniser.transform(texts.select("text")).select(
        remove_stop_words("terms", "en").alias("terms")
    )
    documents, metrics = materialize_with_metrics(tokens, rows=F.count("*"))
    vocab_df = tfidf.vocabulary(tfidf.term_counts(documents), metrics["rows"]).filter(
        f"term_index < {max_terms}"
    )
    if (
        vocab_df.selectExpr("sum(octet_length(term))").first()[0] or 0
    ) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"the {max_terms} most used terms are too large for one model; ask for fewer"
        )
    terms = (
        vocab_df.select("term_index", "term")
        .toArrow()
        .sort_by("term_index")["term"]
        .to_pylist()
    )

    vectorizer = CountVectorizerModel.from_vocabulary(
        terms or [_PLACEHOLDER_TERM], "terms", "counts"
    )
    training_df = (
        documents
        if metrics["rows"]
        else create_local_df(texts.sparkSession, [([],)], "terms array<string>")
    )
    idf = IDF(inputCol="counts", outputCol="weights").fit(
        vectorizer.transform(training_df)
    )
    release(documents)
    return PipelineModel(
        [
            tokeniser,
            vectorizer,
            idf,
            Normalizer(inputCol="weights", outputCol="features"),
        ]
    )


def vectorize(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Replace ``text`` with the three vector columns. Their metadata keeps the size but omits per-term attributes."""
    metadata = {"ml_attr": {"num_attrs": len(model.stages[1].vocabulary)}}
    other_cols = (name for name in texts.columns if name != "text")
    return model.transform(texts).select(
        *other_cols,
        *(F.col(name).alias(name, metadata=metadata) for name in VECTOR_COLUMNS),
    )


def vocabulary(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the model's vocabulary as ``term_index``, ``term``, ``df`` and ``idf`` columns."""
    _, vectorizer, idf, _ = model.stages
    rows = (
        (index, *entry)
        for index, entry in enumerate(
            zip(vectorizer.vocabulary, idf.docFreq, idf.idf.toArray())
        )
    )
    return create_local_df(
        spark, rows, "term_index int, term string, df bigint, idf double"
    ).filter(f"term != '{_PLACEHOLDER_TERM}'")


def entries(vectors: DataFrame, vocab_df: DataFrame) -> DataFrame:
    """Explode the vectors into one row per entry, looking up each ``term`` in the output of :func:`vocabulary`.

    A zero vector produces a single row with ``term_index`` -1.
    """
    counts, weights, features = map(F.unwrap_udt, VECTOR_COLUMNS)
    zipped = F.arrays_zip(
        counts["indices"].alias("term_index"),
        counts["values"].cast("array<bigint>").alias("occurrences"),
        weights["values"].alias("weight"),
        features["values"].alias("unit_weight"),
    )
    exploded_df = vectors.select(
        *(name for name in vectors.columns if name not in VECTOR_COLUMNS),
        F.inline_outer(zipped),
    )
    filled_df = exploded_df.fillna(
        {"term_index": -1, "occurrences": 0, "weight": 0.0, "unit_weight": 0.0}
    )
    return lookup_join(
        filled_df, vocab_df.drop("idf"), ["term_index"], "left", popularity="df"
    ).drop("df")
