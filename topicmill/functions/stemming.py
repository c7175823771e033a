"""Element-wise stemming for arrays of words."""

from collections.abc import Iterator
from functools import lru_cache
from typing import Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from topicmill.functions import english, spanish
from topicmill.functions.arrays import list_offsets

STEMMERS = {"en": english.stem, "es": spanish.stem}

# Maximum number of stems cached per task and language.
STEM_CACHE_SIZE = 1 << 18


def stem_words(words: Column, lang: Column) -> Column:
    """Stem lowercase ``words`` where ``lang`` is ``en`` or ``es``, leaving other rows unchanged.

    Null elements stay null and a null array becomes empty. Each batch is dictionary-encoded, so the
    stemmer runs once per distinct word and array order is preserved without a shuffle.
    """
    return F.arrow_udf(_stem_batches, "array<string>")(words, lang)


def _stem_batches(batches: Iterator[Tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    stemmers = {
        code: lru_cache(STEM_CACHE_SIZE)(stem) for code, stem in STEMMERS.items()
    }
    for word_lists, langs in batches:
        offsets = list_offsets(word_lists)
        words = word_lists.flatten()
        for code, stem in stemmers.items():
            row_mask = (
                pc.equal(langs, code).fill_null(False).to_numpy(zero_copy_only=False)
            )
            word_mask = pa.array(np.repeat(row_mask, np.diff(offsets)))
            encoded = words.filter(word_mask).dictionary_encode()
            stems = pa.array(map(stem, encoded.dictionary.to_pylist()), words.type)
            words = pc.replace_with_mask(words, word_mask, stems.take(encoded.indices))
        yield pa.ListArray.from_arrays(offsets, words)
