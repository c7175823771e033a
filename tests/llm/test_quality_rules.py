from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import Dataset, assert_same_rows, write_tables
from topicmill.llm import queries, queries_sql
from topicmill.llm.quality_rules import apply_rules, order_rules, plan_cascade

WORDS = generate_text(1, 120).split()
# Synthetic junk texts, each violating exactly one rule. The None entry passes every rule.
JUNK_TEXT_BY_RULE = {
    "base": " ".join(WORDS[:49]),
    "word_length": " ".join(word * 5 for word in WORDS),
    "symbols": "## ".join(WORDS),
    "duplicate_lines": "\nmenu\n".join(WORDS),
    "capitals": " ".join(WORDS).upper(),
    "few_letters": " ".join(f"{word} {n}" for n, word in enumerate(WORDS)),
    "bullet_lines": "".join(
        f"• {' '.join(WORDS[n : n + 6])}\n" for n in range(0, 120, 6)
    ),
    "ellipsis_lines": "…\n".join(WORDS),
    "placeholder": " ".join(["Lorem ipsum", *WORDS]),
    None: generate_text(1, 120),
}


def test_each_rule_rejects_matching_junk(spark):
    result_df = apply_rules(documents(spark, enumerate(JUNK_TEXT_BY_RULE.values())))
    assert {(row.text, row.rejected_by, row.kept) for row in result_df.collect()} == {
        (text, rule, rule is None) for rule, text in JUNK_TEXT_BY_RULE.items()
    }
    assert_no_python_udfs(result_df)


def test_counts_match_hand_computed_values(spark):
    row = apply_rules(
        documents(
            spark, [(1, "a b c d\n \n \nx #é\U0001f600\na b c d\nb c d\r\nb c\xa0d|")]
        )
    ).first()
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    ) == (15, 20, 2, 1, 12)


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_DOCS, *enumerate(JUNK_TEXT_BY_RULE.values())], []],
    ids=["odd", "empty"],
)
def test_query_matches_sql(spark, tmp_path, rows):
    dataset = Dataset(
        spark,
        write_tables(tmp_path, documents=[(*row, None, None, None) for row in rows]),
    )
    assert_same_rows(
        dataset.run(queries.rule_verdicts), dataset.sql(queries_sql.RULE_VERDICTS_SQL)
    )


def test_counts_match_reference(spark):
    def reference_counts(text):
        words = text.encode().split()
        lines = [line for line in text.encode().split(b"\n") if line.split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        n_repeat_words = len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        )
        counts = (
            len(b"".join(words).decode()),
            sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
        )
        return (
            len(words),
            *counts,
            n_repeat_words,
            len(words) < 50 or 2 * n_repeat_words > len(words),
        )

    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = (
        apply_rules(
            documents(spark, [*EDGE_CASE_DOCS, *enumerate(JUNK_TEXT_BY_RULE.values())])
        )
        .select("text", *columns)
        .collect()
    )
    assert [row[1:] for row in actual] == [
        reference_counts(row.text or "") for row in actual
    ]


def test_query_matches_sql_and_labels_on_generated_documents(generated):
    actual = generated.run(queries.rule_verdicts)
    assert_same_rows(actual, generated.sql(queries_sql.RULE_VERDICTS_SQL))
    labels_by_id = {row.doc_id: row.quality for row in generated.table("labels")}
    label_matches = [
        row.kept == labels_by_id[row.doc_id]
        for row in actual
        if row.doc_id in labels_by_id and row.n_words >= 50
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)


def test_orders_rules_by_marginal_rejections_per_cost():
    costs = {"dear": 100.0, "cheap": 1.0, "redundant": 2.0, "idle": 1.5}
    plan = order_rules(
        costs, [({"cheap", "redundant"}, 20), ({"dear"}, 40), (set(), 40)]
    )
    assert [(step.rule, step.rejected_share) for step in plan] == [
        ("cheap", 0.2),
        ("dear", 0.5),
        ("idle", 0),
        ("redundant", 0),
    ]


def test_plan_cascade_uses_measured_costs(spark):
    docs = documents(spark, [(n, generate_text(n, 60 + n)) for n in range(40)])
    is_long = F.col("n_words") >= 80
    slow_predicate = F.sha2(F.repeat("text", 3000), 512) != F.col("text")
    plan = plan_cascade(docs, {"a_slow": slow_predicate & is_long, "quick": is_long})
    assert [step.rule for step in plan] == ["quick", "a_slow"] and plan[
        0
    ].rejected_share == 0.5


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = F.raise_error("met").isNull()
    rules = {
        "a_null": F.lit(None).cast("boolean"),
        "b_all": F.col("n_words") > 0,
        "c_fails": raising_rule,
    }
    result_df = apply_rules(
        with_conflicting_columns(documents(spark, [(1, generate_text(1, 99))])),
        rules,
        sample_docs=0,
    )
    assert result_df.first().rejected_by == "b_all"
    assert_conflicting_columns_preserved(result_df)
