"""Agreement metrics for two clusterings of the same items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.numbers import snap_to_zero


def compute_agreement_scores(
    contingency_df: DataFrame,
    group_cols: Sequence[str],
    label_a: str,
    label_b: str,
    count_col: str,
) -> DataFrame:
    """Compute agreement metrics from a contingency table, grouped by ``group_cols``.

    ``count_col`` holds the number of items per (``label_a``, ``label_b``) cell, and ``items`` is their total.
    ``adjusted_rand`` and ``nmi`` (mutual information divided by the mean entropy) are 1 for identical clusterings.
    ``purity`` is the fraction of items in the largest cell of their ``label_a`` cluster.
    """
    grouping_sets = [
        [*group_cols, label_a, label_b],
        [*group_cols, label_a],
        [*group_cols, label_b],
    ]
    counts = contingency_df.groupingSets(
        grouping_sets, *group_cols, label_a, label_b
    ).agg(
        F.expr(f"sum({count_col}) AS n"),
        F.expr(f"max({count_col}) AS largest"),
        F.expr(
            f"CASE WHEN grouping({label_b}) = 1 THEN 'a' WHEN grouping({label_a}) = 1 THEN 'b' ELSE 'ab' END AS side"
        ),
    )
    sides = ("a", "b", "ab")
    totals = counts.groupBy(*group_cols).agg(
        F.expr("sum(IF(side = 'ab', n, 0)) AS items"),
        F.expr("sum(IF(side = 'a', largest, 0)) AS majority"),
        F.expr(
            "count_if(side = 'ab') = least(count_if(side = 'a'), count_if(side = 'b')) AS alike"
        ),
        *(
            F.expr(f"sum(IF(side = '{side}', n * (n - 1D) / 2, 0)) AS pairs_{side}")
            for side in sides
        ),
        *(
            F.expr(f"sum(IF(side = '{side}', n * ln(n), 0)) AS logs_{side}")
            for side in sides
        ),
    )
    entropies = {
        f"entropy_{side}": F.expr(f"ln(items) - logs_{side} / items") for side in sides
    }
    expected_pairs = F.expr("try_divide(pairs_a * pairs_b, items * (items - 1D) / 2)")
    adjusted_rand = F.expr(
        "IF(alike, 1D, try_divide(pairs_ab - by_chance, (pairs_a + pairs_b) / 2 - by_chance))"
    )
    nmi = F.expr(
        "IF(alike, 1D, try_divide(entropy_a + entropy_b - entropy_ab, (entropy_a + entropy_b) / 2))"
    )
    return totals.withColumns({**entropies, "by_chance": expected_pairs}).select(
        *group_cols,
        "items",
        snap_to_zero(adjusted_rand).alias("adjusted_rand"),
        snap_to_zero(nmi).alias("nmi"),
        F.expr("majority / items AS purity"),
    )
