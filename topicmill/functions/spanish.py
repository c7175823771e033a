"""The Spanish stemming algorithm, as published for Snowball 2."""

from __future__ import annotations

import re

from topicmill.functions.suffixes import SuffixTable, find_region_start

# Suffixes for each step of the algorithm, starting with pronouns and the verb forms they attach to.
PRONOUN_SUFFIXES = SuffixTable.removed(
    "me se sela selo selas selos la le lo las les los nos"
)
PRE_PRONOUN_SUFFIXES = SuffixTable.removed(
    "iéndo ándo ár ér ír ando iendo ar er ir yendo"
)

# Noun, adjective and adverb rules: (suffixes, replacement, inner suffixes that may be removed next).
DERIVATION_RULES = (
    (
        "anza anzas ico ica icos icas ismo ismos able ables ible ibles ista istas oso osa osos osas "
        "amiento amientos imiento imientos",
        "",
        "",
    ),
    ("adora ador ación adoras adores aciones ante antes ancia ancias", "", "ic"),
    ("logía logías", "log", ""),
    ("ución uciones", "u", ""),
    ("encia encias", "ente", ""),
    ("amente", "", "iv ativ os ic ad"),
    ("mente", "", "ante able ible"),
    ("idad idades", "", "abil ic iv"),
    ("iva ivo ivas ivos", "", "at"),
)
DERIVATIONAL_SUFFIXES = SuffixTable(
    {
        suffix: replacement
        for suffixes, replacement, _ in DERIVATION_RULES
        for suffix in suffixes.split()
    }
)
INNER_SUFFIXES = {
    suffix: SuffixTable.removed(inner)
    for suffixes, _, inner in DERIVATION_RULES
    if inner
    for suffix in suffixes.split()
}

# Verb suffixes and residual suffixes.
VERB_SUFFIXES_AFTER_U = SuffixTable.removed(
    "ya ye yan yen yeron yendo yo yó yas yes yais yamos"
)
VERB_SUFFIXES_AFTER_GU = ("en", "es", "éis", "emos")
VERB_SUFFIXES = SuffixTable.removed(
    "en es éis emos "
    "arían arías arán arás aríais aría aréis aríamos aremos ará aré "
    "erían erías erán erás eríais ería eréis eríamos eremos erá eré "
    "irían irías irán irás iríais iría iréis iríamos iremos irá iré "
    "aba ada ida ía ara iera ad ed id ase iese aste iste an aban ían aran ieran asen iesen aron ieron "
    "ado ido ando iendo ió ar er ir as abas adas idas ías aras ieras ases ieses ís áis abais íais "
    "arais ierais aseis ieseis asteis isteis ados idos amos ábamos íamos imos áramos iéramos iésemos ásemos"
)
RESIDUAL_SUFFIXES = SuffixTable.removed("os a o á í ó e é")

_VOWEL = "[aeiouáéíóúü]"
_CONSONANT = "[^aeiouáéíóúü]"
_SYLLABLE = re.compile(_VOWEL + _CONSONANT)
_VERB_ROOT = re.compile(
    f"(?s)^(?:.{_CONSONANT}+{_VOWEL}|{_VOWEL}{{2,}}{_CONSONANT}|{_CONSONANT}{_VOWEL}.)"
)
_STRIP_ACCENTS_TABLE = str.maketrans("áéíóú", "aeiou")


def stem(word: str) -> str:
    """Return the stem of a lowercase Spanish word."""
    rv = find_region_start(_VERB_ROOT, word)
    r1 = find_region_start(_SYLLABLE, word)
    r2 = find_region_start(_SYLLABLE, word, r1)

    word = _strip_pronoun(word, rv)
    word = _strip_derivational_suffix(word, r1, r2) or _strip_verb_suffix(word, rv)
    word, residual_suffix = RESIDUAL_SUFFIXES.split(word, rv)
    if residual_suffix in ("e", "é") and word.endswith("gu") and len(word) > rv:
        word = word[:-1]
    return word.translate(_STRIP_ACCENTS_TABLE)


def _strip_pronoun(word: str, rv: int) -> str:
    verb, pronoun = PRONOUN_SUFFIXES.split(word)
    root, verb_suffix = PRE_PRONOUN_SUFFIXES.split(verb)
    if (
        not pronoun
        or not verb_suffix
        or len(root) < rv
        or (verb_suffix == "yendo" and not root.endswith("u"))
    ):
        return word
    return root + verb_suffix.translate(_STRIP_ACCENTS_TABLE)


def _strip_derivational_suffix(word: str, r1: int, r2: int) -> str | None:
    base, suffix = DERIVATIONAL_SUFFIXES.split(word)
    if not suffix or len(base) < (r1 if suffix == "amente" else r2):
        return None
    return (
        INNER_SUFFIXES[suffix].split(base, r2)[0]
        if suffix in INNER_SUFFIXES
        else base + DERIVATIONAL_SUFFIXES.replacements[suffix]
    )


def _strip_verb_suffix(word: str, rv: int) -> str:
    root, suffix = VERB_SUFFIXES_AFTER_U.split(word, rv)
    if suffix and root.endswith("u"):
        return root
    root, suffix = VERB_SUFFIXES.split(word, rv)
    return (
        root[:-1] if suffix in VERB_SUFFIXES_AFTER_GU and root.endswith("gu") else root
    )
