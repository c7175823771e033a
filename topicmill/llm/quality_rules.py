"""Rule-based quality filtering as a short-circuit cascade, using only DataFrame operations.

Each rule is profiled on a sample. Rules then run in descending order of rejections per unit of time, and
evaluation stops at the first rule that rejects a document. Rule order affects cost, not which documents pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.columns import (
    namespace_columns,
    let,
    restore_columns,
    sanitized_text,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_DOCS = 2000
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's estimated cost per document and its rejection rate among documents that pass the earlier rules."""

    rule: str
    nanoseconds: float
    rejected_share: float


def standard_rules() -> dict[str, Column]:
    """Return language-independent rejection predicates over ``text`` and the :data:`STATISTICS` columns."""
    n_words = F.col("n_words")
    n_chars = F.col("word_chars")
    n_lines = F.col("n_lines")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    return {
        "word_length": ~n_chars.between(2 * n_words, 15 * n_words),
        "symbols": F.col("n_symbols") > 0.1 * n_words,
        "duplicate_lines": F.col("n_dup_lines") > 0.3 * n_lines,
        "capitals": count_matches(r"\p{Lu}{2,}+") > 0.4 * n_words,
        "few_letters": count_matches(
            rf"(?:^|[{WHITESPACE_CHARS}])[^\p{{L}}{WHITESPACE_CHARS}]++(?!\p{{L}})"
        )
        > 0.3 * n_words,
        "bullet_lines": count_matches(r"(?:^|\n)[ \t]*+[-*•‣◦] ") > 0.9 * n_lines,
        "ellipsis_lines": count_matches(r"(?:\.\.\.|…)[ \t\r]*+(?:\n|\z)")
        > 0.3 * n_lines,
        "placeholder": F.col("text").rlike("(?i)lorem ipsum"),
    }


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    sample_docs: int = SAMPLE_DOCS,
) -> DataFrame:
    """Add the :data:`STATISTICS`, ``base_failed``, ``kept`` and ``rejected_by`` columns without shuffling documents.

    The base check rejects texts with fewer than 50 words (including null and empty texts) or with more than
    half of their words in repeated trigrams. The rest go through the cascade, where a null predicate does not
    reject. ``rejected_by`` is "base" or the first matching rule; if several rules match, the one reported
    depends on the measured timings. Each row is evaluated independently on its full text, regardless of id or
    length. Empty input gives empty output. Existing columns are preserved unless an output column of the same
    name overwrites them.
    """
    rules = standard_rules() if rules is None else rules
    rule_order = [estimate.rule for estimate in plan_cascade(docs, rules, sample_docs)]
    rejected_by = F.when(F.col("base_failed"), "base")
    for name in rule_order:
        rejected_by = rejected_by.when(rules[name], name)
    evaluated = _with_statistics(docs).withColumn("rejected_by", rejected_by)
    output_cols = {
        name: F.col(name) for name in (*STATISTICS, "base_failed", "rejected_by")
    }
    return restore_columns(evaluated, **output_cols, kept=F.col("rejected_by").isNull())


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Column], sample_docs: int = SAMPLE_DOCS
) -> list[RuleEstimate]:
    """Profile the rules in one pass over about ``sample_docs`` documents and return estimates in execution order."""
    sample = docs.select("text").sample(
        min(1.0, sample_docs / max(docs.count(), 1)), seed=0
    )
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    profile_exprs = [nano_time]
    for rule in rules.values():
        # The lambda prevents common subexpression elimination from evaluating the rule before its start timestamp.
        profile_exprs += [
            let(F.lit(False), lambda default: F.coalesce(rule, default).cast("long")),
            nano_time,
        ]
    trial = F.col("trial")
    rule_indices = range(len(rules))
    outcomes = (
        _with_statistics(sample)
        .filter("NOT base_failed")
        .select(F.array(*profile_exprs).alias("trial"))
        .groupBy(F.array(*(trial[2 * i + 1] for i in rule_indices)))
        .agg(
            F.count("*"),
            *(F.sum(trial[2 * i + 2] - trial[2 * i]) for i in rule_indices),
        )
        .collect()
    )
    n_profiled = max(sum(row[1] for row in outcomes), 1)
    costs = {
        name: max(sum(row[2 + i] for row in outcomes) / n_profiled, 1.0)
        for i, name in enumerate(rules)
    }
    return order_rules(
        costs,
        [
            ({name for name, hit in zip(rules, row[0]) if hit}, row[1])
            for row in outcomes
        ],
    )


def order_rules(
    costs: Mapping[str, float], outcomes: Sequence[tuple[set[str], int]]
) -> list[RuleEstimate]:
    """Order rules greedily by remaining documents rejected per unit cost, breaking ties by lower cost.

    ``outcomes`` pairs each set of rule names with the number of documents rejected by exactly those rules.
    """
    pending_costs, plan = dict(costs), []
    while pending_costs:
        n_rejected = {
            name: sum(docs for hits, docs in outcomes if name in hits)
            for name in pending_costs
        }
        best = min(
            pending_costs,
            key=lambda name: (
                -n_rejected[name] / pending_costs[name],
                pending_costs[name],
                name,
            ),
        )
        n_remaining = sum(docs for _, docs in outcomes)
        plan.append(
            RuleEstimate(
                best, pending_costs.pop(best), n_rejected[best] / max(n_remaining, 1)
            )
        )
        outcomes = [(hits, docs) for hits, docs in outcomes if best not in hits]
    return plan


def _with_statistics(docs: DataFrame) -> DataFrame:
    text = F.col("text")
    words = F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )

    def compute_statistics(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            F.size(lines) - F.size(F.array_distinct(lines)),
            F.when(
                F.size(words) > 3, _count_words_in_repeated_windows(words)
            ).otherwise(0),
            F.size(lines),
        )
        return F.struct(
            *(value.cast("long").alias(name) for name, value in zip(STATISTICS, values))
        )

    # Use a generator so the statistics are computed once, however many rules and filters reference them.
    stats = F.inline(
        F.transform(
            F.array(words),
            lambda w: let(lines, lambda line_array: compute_statistics(w, line_array)),
        )
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return (
        namespace_columns(docs, text=sanitized_text())
        .select("*", stats)
        .withColumn("base_failed", F.expr(base_failed_sql))
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting makes duplicates adjacent, so the cost is O(n log n) even for highly repetitive text.
    """
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashes = F.transform(
        starts, lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])
    )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window["0"] == F.get(sorted_windows, i - 1)["0"]) | (
                window["0"] == F.get(sorted_windows, i + 1)["0"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["1"])

    def count_covered_words(repeats: Column) -> Column:
        new_word_counts = F.transform(
            repeats, lambda start, i: F.least(start - F.get(repeats, i - 1), F.lit(3))
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    return let(
        let(F.sort_array(F.arrays_zip(hashes, starts)), find_repeated_starts),
        count_covered_words,
    )
