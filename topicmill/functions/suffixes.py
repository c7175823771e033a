"""Suffix matching shared by the stemmers."""

from __future__ import annotations

import re


class SuffixTable:
    """A mapping of suffixes to their replacements, with longest-match lookup."""

    def __init__(self, replacements: dict[str, str]):
        self.replacements = replacements
        self._endings = tuple(replacements)
        self._longest = max(map(len, replacements))

    @classmethod
    def removed(cls, suffixes: str) -> SuffixTable:
        return cls(dict.fromkeys(suffixes.split(), ""))

    def split(self, word: str, start: int = 0) -> tuple[str, str]:
        """Return (base, suffix) for the longest suffix at or after ``start``; the suffix is empty if none matches."""
        if word.endswith(self._endings):
            for split_idx in range(max(start, len(word) - self._longest), len(word)):
                if word[split_idx:] in self.replacements:
                    return word[:split_idx], word[split_idx:]
        return word, ""

    def replace(self, word: str, region_start: int = 0) -> str:
        """Replace the longest matching suffix if it begins at or after ``region_start``."""
        base, suffix = self.split(word)
        return (
            base + self.replacements[suffix]
            if suffix and len(base) >= region_start
            else word
        )


def find_region_start(pattern: re.Pattern, word: str, start: int = 0) -> int:
    """Return the end index of the first ``pattern`` match at or after ``start``, or ``len(word)`` if there is none."""
    match = pattern.search(word, start)
    return match.end() if match else len(word)
