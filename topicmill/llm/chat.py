"""Split conversations into training windows that fit a token budget, using only DataFrame operations.

Prefix sums of token counts select spans of whole turns. Every window starts with the conversation's system turn
and repeats a limited amount of history. The loss mask covers each assistant text only in the window where it first
appears. Long conversations are split into segments so that no task has to hold an entire one; segmentation does
not affect the resulting windows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.llm.columns import let, sanitized_text
from topicmill.operators.frames import with_pushdown_barrier
from topicmill.operators.skew import Lookup, running, salted_join
from topicmill.sources.workspace import materialize, materialize_with_metrics

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Two markers, the role and two newlines, assuming the tokenizer treats the markers as special tokens.
TURN_OVERHEAD_TOKENS = 5

# Approximate segment size as a multiple of the token budget (at least 2), and the number of segments chained per task.
SEGMENT_BUDGETS = 64
FAN_IN = 256

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]


@dataclass(frozen=True)
class TokenBudget:
    """Maximum ``tokens`` per window, and limits on the turns and tokens of history repeated within that total."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512

    def __post_init__(self):
        if self.history_turns < 0 or not 0 <= self.history_tokens < self.tokens:
            raise ValueError(
                "the history must be neither negative nor as large as the window"
            )


def token_upper_bound(role: Column, text: Column) -> Column:
    """Return an upper bound on a formatted turn's token count, assuming every token covers at least one byte.

    The bound is the turn's byte length, plus one for the leading space that some tokenizers add.
    """
    return (
        F.octet_length(_turn_header(role))
        + F.octet_length(escape(text))
        + len(TURN_END)
        + 1
    )


def escape(text: Column) -> Column:
    """Escape all control tokens by inserting a backslash between ``<`` and ``|``, in addition to any already there."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_windows(
    turns_df: DataFrame,
    budget: TokenBudget = TokenBudget(),
    tokens: Column | None = None,
) -> DataFrame:
    """Build training windows from (conv_id, turn, role, text) rows.

    ``tokens`` optionally provides the exact token count of each escaped text, which packs windows most tightly.
    Turns without a count fall back to :func:`token_upper_bound`, so the budget holds for any tokenizer whose
    tokens cover at least one byte each.

    Each window has a ``conv_id``, ``text`` and ``loss_spans``, which are zero-based (start, stop) code point offsets.
    Its first ``n_repeated`` turns appeared in earlier windows, and ``first_turn`` is the zero-based index of its first
    new turn in the conversation. ``n_tokens`` is within the budget unless ``over_budget`` is set, which means that a
    single turn plus the system turn is too long. Turns are never truncated.

    A system turn is pinned to every window only if it opens the conversation. Null roles and texts are treated as
    empty, null turn numbers sort last, ties are broken by role and text, and duplicate rows are kept. Rows with a
    null id form one conversation. Other columns are ignored, and empty input produces no windows.
    """
    token_count = token_upper_bound(sanitized_text("role"), sanitized_text())
    if tokens is not None:
        token_count = (
            F.when(tokens >= 0, tokens + TURN_OVERHEAD_TOKENS)
            .when(F.isnull("text"), TURN_OVERHEAD_TOKENS)
            .otherwise(token_count)
        )
    rows = turns_df.select(
        F.struct("conv_id").alias("conv"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        sanitized_text("role").alias("role"),
        sanitized_text().alias("text"),
        token_count.cast("long").alias("tokens"),
    )
    segment_tokens = SEGMENT_BUDGETS * budget.tokens
    totals_df = rows.groupBy("conv").agg(F.sum("tokens").alias("total"))
    long_conversations = Lookup(
        totals_df.filter(F.col("total") > segment_tokens), ["conv"]
    )
    if long_conversations.is_empty:
        return _render_windows(
            _select_window_spans(_build_single_segments(rows), budget), budget
        )
    rows = long_conversations.join(rows, "left")
    chained_df = _with_entry_points(
        _build_multi_segments(rows.filter("total IS NOT NULL"), segment_tokens, budget),
        budget,
    )
    segments_df = _build_single_segments(rows.filter("total IS NULL")).unionByName(
        chained_df
    )
    return _render_windows(_select_window_spans(segments_df, budget), budget)


def parse_new_turns() -> Column:
    """Parse a window's text into (role, text) structs, skipping turns repeated from earlier windows."""

    def parse_turn(parts: Column) -> Column:
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    raw_turns = F.regexp_extract_all(
        "text", F.lit(f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}")
    )
    new_turns = F.filter(raw_turns, lambda _, idx: idx >= F.col("n_repeated"))
    return F.transform(new_turns, lambda turn: let(F.split(turn, "\n", 2), parse_turn))


def extract_loss_texts() -> Column:
    """Extract the unescaped texts covered by a window's loss mask."""
    return F.transform(
        "loss_spans",
        lambda span: unescape(
            F.substring("text", span.start + 1, span.stop - span.start)
        ),
    )


def _turn_header(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))


def _collect_turns() -> Column:
    """Aggregate a segment's turns into a sorted array, with cumulative ``start`` and ``stop`` token offsets."""
    turn = F.struct(
        (F.col("place") - 1).alias("place"),
        (F.col("stop") - F.col("tokens")).alias("start"),
        "stop",
        "is_own",
        "role",
        _turn_header(F.col("role")).alias("header"),
        escape(F.col("text")).alias("body"),
    )
    return F.sort_array(F.collect_list(turn)).alias("turns")


def _build_single_segments(rows: DataFrame) -> DataFrame:
    """Build one segment per short conversation in a single shuffle. The first window starts after any system turn."""
    running_window = (
        Window.partitionBy("conv")
        .orderBy(*_TURN_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {
        "place": F.count("*").over(running_window),
        "stop": F.sum("tokens").over(running_window),
        "is_own": F.lit(True),
    }
    segments_df = _with_pinned_flag(
        rows.withColumns(columns).groupBy("conv").agg(_collect_turns())
    )
    return segments_df.withColumn("entry", F.col("pinned").cast("long"))


def _build_multi_segments(
    rows: DataFrame, segment_tokens: int, budget: TokenBudget
) -> DataFrame:
    """Split long conversations into overlapping segments.

    Each segment produces the windows that start in it, so it also gets copies of the system turn and of any turns
    from adjacent segments that those windows could include.
    """
    increments_df = rows.withColumns(
        {"place": F.lit(1).cast("long"), "stop": F.col("tokens")}
    )
    cumulative_df = running(
        increments_df, ["conv"], _TURN_SORT_COLUMNS, sums=["place", "stop"]
    )
    turns_df = materialize(
        cumulative_df.withColumn(
            "segment", F.expr(f"(stop - tokens) div {segment_tokens}")
        )
    )
    is_pinned = F.expr("place = 1 AND role = 'system' AND stop < total")
    owned_df = turns_df.filter(~is_pinned)
    history_df = owned_df.filter(
        f"stop - tokens + {budget.history_tokens} >= (segment + 1) * {segment_tokens}"
    )
    lookahead_df = owned_df.filter(
        f"stop <= segment * {segment_tokens} + {budget.tokens}"
    )
    system_df = salted_join(
        owned_df.select("conv", "segment").distinct(),
        turns_df.filter(is_pinned).drop("segment"),
        ["conv"],
    )
    overlap_dfs = (
        df.withColumn("segment", F.col("segment") + offset)
        for df, offset in ((history_df, 1), (lookahead_df, -1))
    )
    replicated_df = reduce(DataFrame.unionByName, overlap_dfs, system_df).withColumn(
        "is_own", F.lit(False)
    )
    segments_df = (
        owned_df.withColumn("is_own", F.lit(True))
        .unionByName(replicated_df)
        .groupBy("conv", "segment")
        .agg(_collect_turns())
    )
    return materialize(
        _with_pinned_flag(segments_df.filter("array_contains(turns.is_own, true)"))
    )


def _with_pinned_flag(segments_df: DataFrame) -> DataFrame:
    pinned_flag = F.expr(
        "CAST(turns[0].place = 0 AND turns[0].role = 'system' AND size(turns) > 1 AS int)"
    )
    return with_pushdown_barrier(segments_df, "pinned", pinned_flag)


def _available_tokens_sql(budget: TokenBudget) -> str:
    return f"{budget.tokens} - pinned * turns[0].stop"


def _history_start_sql(budget: TokenBudget) -> str:
    """Return SQL for the index of a window's first history turn, given that its first new turn is ``i``."""
    fits_sql = f"turns[j].start >= greatest(turns[i].start - {budget.history_tokens}, turns[i].stop - ({_available_tokens_sql(budget)}))"
    return f"coalesce(array_min(filter(sequence(greatest(i - {budget.history_turns}, pinned), i), j -> {fits_sql})), i)"


def _with_entry_points(segments_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Add ``entry``, the index of the turn at which each segment's first window starts.

    The entry point depends on all earlier segments. Each segment therefore precomputes a transition table from its
    possible entry points to the next segment's entry point, and only these small tables are chained.
    """
    steps_sql = (
        "transform(sequence(int(log2(size(turns))), 0), bit -> shiftleft(1, bit))"
    )
    next_start_sql = f"""transform(array(turns[{_history_start_sql(budget)}].start + {_available_tokens_sql(budget)}), limit ->
        aggregate({steps_sql}, i, (last, step) -> IF(get(turns, last + step).stop <= limit, last + step, last)))[0] + 1"""
    jumps_sql = f"transform(sequence(0, size(turns)), i -> IF(get(turns, i).is_own, {next_start_sql}, i))"
    exit_points = F.expr(
        f"aggregate({steps_sql}, {jumps_sql}, (jumps, step) -> transform(jumps, i -> jumps[i]))"
    )
    is_candidate_sql = f"turns[i].is_own AND turns[i].start <= turns[first_own].start + {budget.tokens}"
    transitions_sql = f"""transform(filter(sequence(0, size(turns) - 1), i -> {is_candidate_sql}),
        i -> named_struct('entry', turns[i].place, 'exit', turns[exits[i] - 1].place + 1)) AS moves"""
    first_owned_idx = F.expr("int(array_position(turns.is_own, true)) - 1")
    exits_df = with_pushdown_barrier(
        with_pushdown_barrier(segments_df, "first_own", first_owned_idx),
        "exits",
        exit_points,
    )
    return segments_df.join(
        _resolve_entry_points(exits_df.selectExpr("conv", "segment", transitions_sql)),
        ["conv", "segment"],
    ).drop("segment")


def _resolve_entry_points(segments_df: DataFrame) -> DataFrame:
    """Resolve each segment's entry point from the transition tables in ``moves``.

    Recursively merges runs of consecutive segments until a single run remains per conversation.
    """
    sorted_parts = F.expr("sort_array(collect_list(struct(segment, moves))) AS parts")
    grouped_df = segments_df.groupBy(
        "conv", F.expr(f"segment div {FAN_IN} AS run")
    ).agg(sorted_parts)
    runs_df, metrics = materialize_with_metrics(grouped_df, last=F.max("run"))
    transition_sql = (
        "(place, part) -> get(filter(part.moves, move -> move.entry = place), 0).exit"
    )
    if metrics["last"]:
        composed_sql = f"named_struct('entry', first.entry, 'exit', aggregate(parts, first.entry, {transition_sql}))"
        merged_df = runs_df.selectExpr(
            "conv",
            "run AS segment",
            f"transform(parts[0].moves, first -> {composed_sql}) AS moves",
        )
        run_entries_df = runs_df.join(
            _resolve_entry_points(merged_df).withColumnRenamed("segment", "run"),
            ["conv", "run"],
        )
    else:
        run_entries_df = runs_df.withColumn("entry", F.expr("parts[0].moves[0].entry"))
    entry_sql = f"named_struct('segment', own.segment, 'entry', aggregate(slice(parts, 1, i), entry, {transition_sql}))"
    return run_entries_df.selectExpr(
        "conv", f"inline(transform(parts, (own, i) -> {entry_sql}))"
    )


def _select_window_spans(segments_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Greedily pack new turns into windows. Returns one row per window, with its turns in ``shows``."""
    spans_sql = f"""aggregate(
        filter(sequence(0, size(turns) - 1), i -> turns[i].place >= entry),
        CAST(array() AS array<struct<history int, first int>>),
        (spans, i) -> IF(
            turns[i].stop - turns[try_element_at(spans, -1).history].start <= {_available_tokens_sql(budget)},
            spans,
            array_append(spans, named_struct('history', {_history_start_sql(budget)}, 'first', i))))"""
    stop_sql = "coalesce(get(spans, number + 1).first, size(turns))"
    is_first_window_sql = "turns[span.first].place = pinned"
    return (
        with_pushdown_barrier(segments_df, "spans", F.expr(spans_sql))
        .selectExpr("*", "posexplode(spans) AS (number, span)")
        .filter("turns[span.first].is_own")
        .selectExpr(
            "conv.conv_id",
            f"turns[IF({is_first_window_sql}, 0, span.first)].place AS first_turn",
            f"IF({is_first_window_sql}, 0, pinned + span.first - span.history) AS n_repeated",
            f"concat(slice(turns, 1, pinned), slice(turns, span.history + 1, {stop_sql} - span.history)) AS shows",
        )
    )


def _render_windows(windows_df: DataFrame, budget: TokenBudget) -> DataFrame:
    body_start_sql = "at.chars + length(shows[i].header)"
    body_stop_sql = f"{body_start_sql} + length(shows[i].body)"
    loss_spans_sql = f"""aggregate(
        sequence(0, size(shows) - 1),
        named_struct('chars', 0, 'spans', CAST(array() AS array<struct<start int, stop int>>)),
        (at, i) -> named_struct(
            'chars', {body_stop_sql} + {len(TURN_END)},
            'spans', IF(
                i >= n_repeated AND shows[i].role = 'assistant',
                array_append(at.spans, named_struct('start', {body_start_sql}, 'stop', {body_stop_sql})),
                at.spans))).spans"""
    formatted_turns = F.transform(
        "shows", lambda turn: F.concat(turn.header, turn.body, F.lit(TURN_END))
    )
    n_tokens = F.expr(
        "aggregate(shows, 0L, (total, turn) -> total + turn.stop - turn.start)"
    )
    return windows_df.select(
        "conv_id",
        "first_turn",
        "n_repeated",
        F.array_join(formatted_turns, "").alias("text"),
        F.expr(loss_spans_sql).alias("loss_spans"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.tokens).alias("over_budget"),
    )
