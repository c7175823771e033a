"""Column expressions that parse a discussion post's header block, body, individual headers and timestamp."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicmill.functions.text import lower

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# UTC offsets, in hours, of the time zone abbreviations recognised in the Date header.
UTC_OFFSET_HOURS = {
    "gmt": 0,
    "ut": 0,
    "utc": 0,
    "est": -5,
    "edt": -4,
    "cst": -6,
    "cdt": -5,
    "mst": -7,
    "mdt": -6,
    "pst": -8,
    "pdt": -7,
}

# The weekday and anything after the zone are ignored.
_DATE_FIELDS = ("day", "month", "year", "hour", "minute", "second", "zone")
_DATE_PATTERN = (
    rf"(?s)^(?:\p{{L}}+, *)?(\d{{1,2}}) +({'|'.join(MONTHS)}) +(\d{{4}}|\d\d)"
    r" +([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d))?(?: +([^ ]+).*)?\z"
)

# Matches the rest of the line after a header name and captures the value, trimmed of spaces and tabs.
_HEADER_VALUE_PATTERN = r":[ \t]*+((?:[^\n]*[^ \t\n])?)"


def _split_header_and_body(raw_text: Column | str) -> Column:
    """Split the text at the first empty line. Every header line in the result is preceded by a line feed."""
    return F.split(
        F.concat(F.lit("\n"), F.replace(raw_text, F.lit("\r\n"), F.lit("\n"))),
        "\n\n",
        2,
    )


def body(raw_text: Column | str) -> Column:
    """Return the text after the first empty line, with CRLF normalised to LF; null if there is no empty line."""
    return F.get(_split_header_and_body(raw_text), 1)


def extract_header_block(raw_text: Column | str) -> Column:
    """Return the unfolded header lines before the first empty line; null if there is no empty line."""
    header_block = F.try_element_at(_split_header_and_body(raw_text), F.lit(-2))
    return F.regexp_replace(header_block, r"(?<![ \t])[ \t]*+(?:\n[ \t]++)++", " ")


def header(header_block: Column | str, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null if there is none."""
    return F.get(
        F.regexp_extract_all(
            header_block, F.lit(rf"\n(?i:{re.escape(name)}){_HEADER_VALUE_PATTERN}"), 1
        ),
        0,
    )


def headers(header_block: Column | str) -> Column:
    """Return all headers in order as (lowercase ``name``, ``value``) structs, skipping lines without ``name:``."""
    line_pattern = F.lit(rf"\n([^: \t\n]++){_HEADER_VALUE_PATTERN}")
    return F.zip_with(
        F.regexp_extract_all(header_block, line_pattern, 1),
        F.regexp_extract_all(header_block, line_pattern, 2),
        lambda name, value: F.struct(lower(name).alias("name"), value.alias("value")),
    )


def newsgroup_names(newsgroups: Column | str) -> Column:
    """Return the distinct non-empty names in a Newsgroups header."""
    return F.array_distinct(
        F.array_remove(
            F.transform(F.split(newsgroups, ","), lambda name: F.trim(name)), ""
        )
    )


def extract_message_ids(header_value: Column | str) -> Column:
    """Extract the message IDs from a header value in order, including their angle brackets."""
    return F.regexp_extract_all(header_value, F.lit("<[^>]*>"), 0)


def parse_date_header(date_header: Column | str) -> Column:
    """Parse a Date header into a struct of day, month, year, hour, minute, second and zone; all empty if malformed."""
    lowercased = lower(date_header)
    return F.struct(
        *(
            F.regexp_extract(lowercased, _DATE_PATTERN, group).alias(name)
            for group, name in enumerate(_DATE_FIELDS, 1)
        )
    )


def utc_offset_minutes(date_col: str) -> Column:
    """Return the UTC offset in minutes of a :func:`parse_date_header` column; null if the zone is absent or unknown."""
    named_cases = " ".join(
        f"WHEN {date_col}.zone = '{name}' THEN {60 * hours}"
        for name, hours in UTC_OFFSET_HOURS.items()
    )
    hhmm = f"try_cast({date_col}.zone AS int)"
    numeric_case = f"WHEN {date_col}.zone RLIKE '^[+-][0-9]{{4}}$' THEN {hhmm} DIV 100 * 60 + {hhmm} % 100"
    return F.expr(f"CASE {named_cases} {numeric_case} END")


def wall_clock_timestamp(date_col: str) -> Column:
    """Interpret the local time in a :func:`parse_date_header` column as UTC; null if it is malformed or invalid."""
    day, year, hour, minute, second = (
        f"try_cast({date_col}.{name} AS int)"
        for name in ("day", "year", "hour", "minute", "second")
    )
    century = f"CASE WHEN length({date_col}.year) = 4 THEN 0 WHEN {year} < 50 THEN 2000 ELSE 1900 END"
    month = f"find_in_set({date_col}.month, '{','.join(MONTHS)}')"
    return F.expr(
        f"try_make_timestamp(nullif({century} + {year}, 0), {month}, {day}, {hour}, {minute}, nvl({second}, 0), 'UTC')"
    )
