r"""Format conversations as training windows that fit a token budget.

A turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. Prefix sums of token counts split
a conversation into spans of whole turns. Each span after the first becomes a window that repeats
the system turn and as much recent history as fits. The loss mask covers only a window's new
assistant messages, so each is trained on once. Only built-in Spark functions are used. Typical
conversations need one shuffle; oversized ones are numbered in blocks across multiple tasks.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    first,
    floor,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from vacantia.operators.joins import join_summary
from vacantia.operators.ordered import ROWS_PER_TASK, Ordering, apply_ordered
from vacantia.sources.scratch import stage

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Template overhead per turn: two markers, the role and two line breaks.
_TEMPLATE_TOKENS = 5
_SPANS_PER_BLOCK = 1024


@dataclass(frozen=True)
class WindowBudget:
    """Window limits: ``tokens`` in total and up to ``history_turns`` repeated earlier turns.

    The span stride is ``history_tokens`` less than the capacity, reserving space for that history.
    """

    tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 2

    def __post_init__(self) -> None:
        if self.tokens < 1 or min(self.history_tokens, self.history_turns) < 0:
            raise ValueError(
                "A budget needs at least one token, and history cannot be negative"
            )


def escape(text: Column) -> Column:
    r"""Escape special tokens: ``<|`` becomes ``<\|``, and ``<\|`` gets an extra backslash."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def estimate_tokens(text: Column) -> Column:
    """Estimate subword tokens: one per run of up to four letters or other non-space character."""
    return regexp_count(text, lit(r"[A-Za-z]{1,4}|[^ ]"))


def _total_tokens(turns: Column) -> Column:
    return aggregate(
        turns.tokens, lit(0).cast("long"), lambda total, tokens: total + tokens
    )


def _assign_spans(
    turns_df: DataFrame, ordering: Ordering, budget: WindowBudget
) -> DataFrame:
    """Group each conversation's turns into ``new`` arrays by ``span``, an increasing ID with gaps.

    Bucket b covers ``capacity`` tokens starting at ``b * stride``. A turn is assigned to the first
    bucket covering its end. If it starts before that bucket, it gets its own span just before it.
    """
    turns_df = ordering.running_totals(turns_df, place=lit(1), tokens=col("tokens"))
    is_system = (col("running_place") == 1) & (col("role") == "system")
    turns_df = ordering.running_totals(
        turns_df, system=when(is_system, col("tokens")).otherwise(0)
    )

    capacity = greatest(budget.tokens - col("total_system"), lit(1))
    stride = greatest(capacity - budget.history_tokens, ceil(capacity / 2))
    end_offset = col("running_tokens") - col("total_system")
    bucket = greatest(ceil((end_offset - capacity) / stride), lit(0))
    fits = is_system | (end_offset - col("tokens") >= bucket * stride)
    turn = struct(
        (col("running_place") - 1).alias("place"),
        "tokens",
        is_system.alias("is_system"),
        (col("role") == "assistant").alias("is_target"),
        concat(lit(TURN_START), url_encode("role"), lit("\n")).alias("head"),
        escape(col("text")).alias("body"),
    )
    assigned_df = turns_df.select(
        "key", (2 * bucket + fits.cast("int")).alias("span"), turn.alias("turn")
    )
    return assigned_df.groupBy("key", "span").agg(
        sort_array(collect_list("turn")).alias("new")
    )


def _with_context(
    spans_df: DataFrame, use_blocks: bool, budget: WindowBudget
) -> DataFrame:
    """Add ``context``: the system turn plus the previous span's last turns that fit the budget."""
    new_turns = col("new")
    is_first = new_turns[0].place == 0
    system_turn = F.filter(new_turns, lambda turn: turn.is_system)
    if use_blocks:
        spans_df = stage(spans_df)
        system_turns_df = spans_df.filter(is_first).select(
            "key", system_turn.alias("system")
        )
        spans_df = join_summary(spans_df, system_turns_df, "key")
    else:
        conversation_window = Window.partitionBy("key").orderBy("span")
        spans_df = spans_df.withColumn(
            "system", first(system_turn).over(conversation_window)
        )

    tail_start = size(new_turns) - budget.history_turns
    tail = F.filter(new_turns, lambda turn, i: ~turn.is_system & (i >= tail_start))
    block = floor(col("span") / _SPANS_PER_BLOCK) if use_blocks else None
    spans_df = Ordering(["key"], ["span"], block).previous(spans_df, tail)
    previous = col("previous")
    system = col("system")
    remaining_tokens = budget.tokens - _total_tokens(system) - _total_tokens(new_turns)
    history = F.filter(
        previous,
        lambda _, i: _total_tokens(F.slice(previous, i + 1, size(previous)))
        <= remaining_tokens,
    )
    context = when(is_first, array()).otherwise(concat(system, history))
    return spans_df.withColumn("context", context)


def _loss_spans(turns: Column, n_context: Column) -> Column:
    def append_offset(offsets: Column, turn: Column) -> Column:
        rendered_length = length(turn.head) + length(turn.body) + len(TURN_END)
        return array_append(offsets, element_at(offsets, -1) + rendered_length)

    def build_target_spans(offsets: Column) -> Column:
        def build_span(turn: Column, i: Column) -> Column:
            start = offsets[i] + length(turn.head)
            bounds = struct(
                start.alias("start"), (start + length(turn.body)).alias("end")
            )
            return when(turn.is_target & (i >= n_context), bounds)

        return array_compact(transform(turns, build_span))

    return aggregate(turns, array(lit(0)), append_offset, build_target_spans)


def format_windows(
    conversations_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    turns_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    Each window has ``conv_id``, ``first_turn`` (zero-based index of its first new turn),
    ``n_context`` (number of repeated turns before it), ``n_tokens``, ``text`` and ``loss_spans``
    (code point ranges ``[start, end)``). Only a leading system turn is repeated in every window.

    Turns are never truncated or dropped: one that does not fit alongside the system turn gets its
    own over-budget window. Null texts and roles are treated as empty, null turn numbers sort last,
    and rows with a null ID form one conversation. Ties are broken by role and text, and duplicate
    rows are kept as separate turns. Other columns are ignored, and empty input yields no windows.
    """

    def build_windows(turns_df: DataFrame, ordering: Ordering) -> DataFrame:
        tokens = count_tokens(escape(col("text"))).cast("long") + _TEMPLATE_TOKENS
        spans_df = _assign_spans(
            turns_df.withColumn("tokens", tokens), ordering, budget
        )
        spans_df = _with_context(spans_df, ordering.block is not None, budget)
        window_turns = col("shown")
        n_context = size("context")
        rendered = transform(
            window_turns, lambda turn: concat(turn.head, turn.body, lit(TURN_END))
        )
        return spans_df.withColumn("shown", concat("context", "new")).select(
            "key.conv_id",
            col("new")[0].place.alias("first_turn"),
            n_context.alias("n_context"),
            _total_tokens(window_turns).alias("n_tokens"),
            array_join(rendered, "").alias("text"),
            _loss_spans(window_turns, n_context).alias("loss_spans"),
        )

    turns_df = conversations_df.select(
        struct("conv_id").alias("key"),
        isnull("turn").alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
        # Used only as a tie-breaker for otherwise identical rows.
        monotonically_increasing_id().alias("copy"),
    )
    return apply_ordered(
        turns_df,
        ["key"],
        turns_df.columns[1:],
        build_windows,
        turns_per_task,
        distinct=False,
    )


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Parse windows into new ``turns`` (role, text) and the ``targets`` in their loss spans."""
    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    rendered = regexp_extract_all("text", lit(pattern), 1)

    def parse_turn(turn: Column) -> Column:
        parts = split(turn, "\n", 2)
        return struct(
            url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    def extract_target(span: Column) -> Column:
        return unescape(substring("text", span.start + 1, span.end - span.start))

    new_turns = F.filter(rendered, lambda _, i: i >= col("n_context"))
    return windows_df.select(
        "conv_id",
        "first_turn",
        transform(new_turns, parse_turn).alias("turns"),
        transform("loss_spans", extract_target).alias("targets"),
        length("text").alias("formatted_chars"),
    )


def compute_digests(windows_df: DataFrame) -> DataFrame:
    """Compute per-conversation checksums of turns and loss targets to audit a formatted table.

    SHA-256 is sequential, so unlike formatting, this collects each conversation into a single row.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    window_content = struct(
        "first_turn",
        array_join(lines, "").alias("said"),
        array_join("targets", "").alias("trained"),
    )
    conversations_df = (
        parse_windows(windows_df)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            sort_array(collect_list(window_content)).alias("parts"),
            F.sum("formatted_chars").alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
    )
    turns_text, target_text = (
        array_join(f"parts.{name}", "") for name in ("said", "trained")
    )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(turns_text, 256).alias("turns_sha256"),
        length(target_text).cast("long").alias("loss_chars"),
        sha2(target_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
