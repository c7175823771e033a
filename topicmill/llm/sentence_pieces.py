"""Encode and decode documents with a SentencePiece byte-pair encoding (BPE) model."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from topicmill.functions.arrays import list_offsets, list_values
from topicmill.llm.columns import (
    namespace_columns,
    namespaced_name,
    restore_columns,
    sanitized_text,
)
from topicmill.llm.prefix_table import PrefixEncoder
from topicmill.llm.vocabularies import read_vocabulary
from topicmill.llm.words import chunk_texts

MODEL_FILE = "piece_bpe_32k.model"

# Bytes of text to encode at once. Larger chunks have a higher proportion of duplicate words.
CHUNK_BYTES = 2 << 20


def encode(
    docs: DataFrame, model_path: str | None = None, with_decoded: bool = False
) -> DataFrame:
    """Replace ``text`` with its token ``ids``, without BOS or EOS tokens, and optionally add the ``decoded`` text.

    The ids match those of the sentencepiece library. Null and empty texts produce no tokens. Rows are encoded
    independently, without truncation or a shuffle. Other columns are preserved unless an output column of the same
    name overwrites them. Empty input gives empty output. Models that are not fully defined by BPE merges, such as
    unigram models, are rejected.
    """
    model = read_vocabulary(docs.sparkSession, model_path, MODEL_FILE)
    PrefixEncoder(model).check_model()
    rows = namespace_columns(docs, text=sanitized_text()).drop(namespaced_name("text"))
    added_schema = StructType.fromDDL(
        "ids array<int>" + ", decoded string" * with_decoded
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PrefixEncoder(model)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_texts(batch["text"], CHUNK_BYTES)
        ):
            ids = encoder.encode(chunk["text"].to_pylist())
            encoded = chunk.append_column("ids", ids).drop_columns("text")
            yield (
                encoded.append_column(
                    "decoded", _decode_token_ids(encoder.library, ids)
                )
                if with_decoded
                else encoded
            )

    results = rows.mapInArrow(
        encode_batches, StructType([*rows.drop("text").schema, *added_schema])
    )
    return restore_columns(
        results, **{name: F.col(name) for name in added_schema.names}
    )


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add or replace ``text`` by decoding ``ids``. A null array decodes to an empty string; null ids are skipped."""
    model = read_vocabulary(encoded.sparkSession, model_path, MODEL_FILE)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        return (_decode_token_ids(processor, ids) for ids in batches)

    decode_udf = F.arrow_udf(decode_batches, "string")
    return encoded.withColumn("text", decode_udf(F.array_compact("ids")))


def _decode_token_ids(processor: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    values = list_values(ids)
    return pa.array(
        [
            processor.decode(values[a:b].tolist())
            for a, b in pairwise(list_offsets(ids))
        ],
        pa.string(),
    )
