"""The English (Porter2) stemming algorithm, as published for Snowball 2."""

from __future__ import annotations

import re

from topicmill.functions.suffixes import SuffixTable, find_region_start

# Exceptions: irregular words with their stems, and words that look inflected but are not.
IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
INVARIANT_WORDS = {"sky", "news", "howe", "atlas", "cosmos", "bias", "andes"}
INVARIANT_SINGULARS = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}

# Suffixes and their replacements for each step of the algorithm.
POSSESSIVE_SUFFIXES = SuffixTable.removed("' 's 's'")
PARTICIPLE_SUFFIXES = SuffixTable(
    {"eed": "ee", "eedly": "ee", "ed": "", "edly": "", "ing": "", "ingly": ""}
)
COMPOUND_SUFFIXES = SuffixTable(
    {
        "tional": "tion",
        "enci": "ence",
        "anci": "ance",
        "abli": "able",
        "entli": "ent",
        "izer": "ize",
        "ization": "ize",
        "ational": "ate",
        "ation": "ate",
        "ator": "ate",
        "alism": "al",
        "aliti": "al",
        "alli": "al",
        "fulness": "ful",
        "ousli": "ous",
        "ousness": "ous",
        "iveness": "ive",
        "iviti": "ive",
        "biliti": "ble",
        "bli": "ble",
        "ogi": "og",
        "fulli": "ful",
        "lessli": "less",
        "li": "",
    }
)
DERIVATIONAL_SUFFIXES = SuffixTable(
    {
        "tional": "tion",
        "ational": "ate",
        "alize": "al",
        "icate": "ic",
        "iciti": "ic",
        "ical": "ic",
        "ful": "",
        "ness": "",
        "ative": "",
    }
)
RESIDUAL_SUFFIXES = SuffixTable.removed(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion"
)
REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}
DOUBLE_CONSONANTS = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")

# A y that acts as a consonant is temporarily marked as Y during stemming.
_CONSONANT_Y = re.compile(r"(^|[aeiouy])y")
_VOWEL = re.compile(r"[aeiouy]")
_SYLLABLE = re.compile(r"[aeiouy][^aeiouy]")
_FIRST_SYLLABLE = re.compile(r"^(?:gener|commun|arsen)|[aeiouy][^aeiouy]")
_SHORT_ENDING = re.compile(r"(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])\Z")


def stem(word: str) -> str:
    """Return the stem of a lowercase English word."""
    if len(word) < 3 or word in INVARIANT_WORDS:
        return word
    if word in IRREGULAR_STEMS:
        return IRREGULAR_STEMS[word]
    word = word.removeprefix("'")
    if "y" in word:
        word = _CONSONANT_Y.sub(r"\1Y", word)
    r1 = find_region_start(_FIRST_SYLLABLE, word)
    r2 = find_region_start(_SYLLABLE, word, r1)

    word = _strip_plural(POSSESSIVE_SUFFIXES.replace(word))
    if word not in INVARIANT_SINGULARS:
        word = _strip_participle(word, r1)
        if len(word) > 2 and word[-1] in "yY" and word[-2] not in "aeiouy":
            word = word[:-1] + "i"
        word = _replace_suffix(word, COMPOUND_SUFFIXES, r1)
        word = _replace_suffix(
            word, DERIVATIONAL_SUFFIXES, r2 if word.endswith("ative") else r1
        )
        word = _replace_suffix(word, RESIDUAL_SUFFIXES, r2)
        word = _strip_final_letter(word, r1, r2)
    return word.replace("Y", "y")


def _strip_plural(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and _VOWEL.search(word[:-2])
    ):
        return word[:-1]
    return word


def _strip_participle(word: str, r1: int) -> str:
    base, suffix = PARTICIPLE_SUFFIXES.split(word)
    if suffix.startswith("eed"):
        return PARTICIPLE_SUFFIXES.replace(word, r1)
    if not suffix or not _VOWEL.search(base):
        return word
    if base.endswith(DOUBLE_CONSONANTS):
        return base[:-1]
    needs_final_e = base.endswith(("at", "bl", "iz")) or (
        len(base) == r1 and _SHORT_ENDING.search(base)
    )
    return base + "e" if needs_final_e else base


def _replace_suffix(word: str, suffixes: SuffixTable, region_start: int) -> str:
    base, suffix = suffixes.split(word)
    if (
        not suffix
        or len(base) < region_start
        or (
            suffix in REQUIRED_PRECEDING_LETTERS
            and base[-1] not in REQUIRED_PRECEDING_LETTERS[suffix]
        )
    ):
        return word
    return base + suffixes.replacements[suffix]


def _strip_final_letter(word: str, r1: int, r2: int) -> str:
    base = word[:-1]
    if len(base) >= r2 and word.endswith(("e", "ll")):
        return base
    if len(base) >= r1 and word.endswith("e") and not _SHORT_ENDING.search(base):
        return base
    return word
