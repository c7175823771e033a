"""Per-section token counts, computed by tokenizing each document once.

A token can cross a section boundary, so tokenizing sections separately would count tokens that the model never
sees. Instead, token character spans are joined to section spans.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.arrays import list_offsets, list_rows
from topicmill.llm.columns import (
    namespace_columns,
    let,
    restore_columns,
    sanitized_text,
)
from topicmill.llm.vocabularies import read_vocabulary
from topicmill.llm.words import sizes_to_offsets, chunk_texts

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for 50k byte-level BPE vocabularies. Merges only happen within a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

AttributionRule = Literal["first", "middle", "last"]

_ANCHORS: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "first": lambda first, last: first,
    "middle": lambda first, last: (first + last) // 2,
    "last": lambda first, last: last,
}
_RESULT_SCHEMA = "n_tokens long, sections array<struct<name string, start long, stop long, n_tokens long, n_crossing long>>"


def count_tokens(
    docs: DataFrame,
    sections: Column,
    rule: AttributionRule = "middle",
    ranks_path: str | None = None,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add the text's total ``n_tokens`` and a ``sections`` array with per-section ``n_tokens`` and ``n_crossing``.

    ``sections`` is an array of (name, start, stop) with zero-based code point offsets and an exclusive ``stop``. A
    token is attributed to the sections containing its first, middle or last character, depending on ``rule``; the
    midpoint rounds down. Counts for sections that partition a text therefore sum to its total. ``n_crossing`` is the
    number of a section's tokens that extend outside it. Sections may overlap, leave gaps and be in any order.

    Null texts and arrays are treated as empty, and null or out-of-range offsets fall back to the text's bounds.
    Special token strings are encoded as ordinary text. Rows are processed independently, with no truncation or
    shuffle. Empty input returns no rows. Other columns are preserved unless an output column has the same name.
    """
    ranks_data = read_vocabulary(docs.sparkSession, ranks_path, RANKS_FILE)
    anchor = _ANCHORS[rule]

    def count(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = _Encoder(ranks_data, pattern)
        for texts, spans in batches:
            yield pa.concat_arrays(
                [
                    _attribute_tokens_to_sections(
                        encoder, texts[chunk], spans[chunk], anchor
                    )
                    for chunk in chunk_texts(texts)
                ]
            )

    # Spark cannot pass an expression with lambdas to a Python UDF, but it can pass a generator's output.
    spans = F.explode(
        F.array(sections.cast("array<struct<name string, start long, stop long>>"))
    )
    count_udf = F.arrow_udf(count, _RESULT_SCHEMA)
    with_counts = namespace_columns(
        docs, text=sanitized_text(), spans=spans
    ).withColumn("counts", count_udf("text", "spans"))
    return restore_columns(
        with_counts,
        n_tokens=F.col("counts.n_tokens"),
        sections=F.col("counts.sections"),
    )


def split_lead_and_body() -> Column:
    """Split ``text`` into two sections: its first sentence or line, including trailing whitespace, and the rest."""

    def build_sections(text: Column) -> Column:
        lead_length = F.length(
            F.regexp_extract(text, r"(?s)\A.*?(?:(?:[.!?]\s|\n)\s*+|\z)", 0)
        )
        return let(
            lead_length,
            lambda end: F.array(
                _make_section("lead", F.lit(0), end),
                _make_section("body", end, F.length(text)),
            ),
        )

    return let(sanitized_text(), build_sections)


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per field. Each separator belongs to the preceding field."""
    parts = [
        F.concat(sanitized_text(name), F.lit(separator)) for name in fields[:-1]
    ] + [sanitized_text(fields[-1])]
    sections, start = [], F.lit(0)
    for name, part in zip(fields, parts):
        sections.append(_make_section(name, start, start := start + F.length(part)))
    return F.concat(*parts), F.array(*sections)


def _make_section(name: str, start: Column, stop: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), start.alias("start"), stop.alias("stop"))


class _Encoder:
    def __init__(self, ranks_data: bytes, pattern: str):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_data.splitlines())
        }
        self._pattern = pattern
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def token_bytes(self, text: str) -> np.ndarray:
        """Return the byte length of each token in ``text``."""
        try:
            token_ids = self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine overflows its stack on about a million consecutive spaces.
            pieces = regex.findall(self._pattern, text)
            token_ids = [
                token
                for piece in pieces
                for token in self._encoding._encode_single_piece(piece)
            ]
        return self._token_bytes[token_ids]


def _attribute_tokens_to_sections(
    encoder: _Encoder, texts: pa.Array, sections: pa.Array, anchor: Callable
) -> pa.Array:
    """Interval-join tokens to sections by binary search over character offsets in the concatenated ``texts``."""
    strings = texts.to_pylist()
    token_sizes = [encoder.token_bytes(text) for text in strings]
    token_offsets = sizes_to_offsets(np.concatenate(token_sizes))
    byte_to_char = (
        np.cumsum(np.frombuffer("".join(strings).encode(), np.uint8) & 0xC0 != 0x80) - 1
    )
    first_char = byte_to_char[token_offsets[:-1]]
    last_char = byte_to_char[token_offsets[1:] - 1]

    text_starts = sizes_to_offsets([len(text) for text in strings])
    text_ids = list_rows(sections)
    base = text_starts[text_ids]
    text_lengths = np.diff(text_starts)[text_ids]
    names, starts, stops = pc.list_flatten(sections).flatten()
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, text_lengths)
    stops = np.clip(
        stops.fill_null(int(text_starts[-1])).to_numpy(), starts, text_lengths
    )

    low, high = np.searchsorted(
        anchor(first_char, last_char), [base + starts, base + stops]
    )
    num_contained = np.maximum(
        np.searchsorted(last_char, base + stops)
        - np.searchsorted(first_char, base + starts),
        0,
    )
    section_counts = pa.StructArray.from_arrays(
        [names, starts, stops, high - low, high - low - num_contained],
        ["name", "start", "stop", "n_tokens", "n_crossing"],
    )
    totals = np.array([len(sizes) for sizes in token_sizes])
    return pa.StructArray.from_arrays(
        [totals, pa.ListArray.from_arrays(list_offsets(sections), section_counts)],
        ["n_tokens", "sections"],
    )
