"""Test that conversations round-trip through chat windowing. All chat turns are synthetic."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, length

from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_executed_plan, prose
from vacantia.llm import chat_windows
from vacantia.llm.chat_windows import WindowBudget, format_windows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BUDGET = WindowBudget(tokens=120, history_tokens=40, history_turns=2)


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(4)
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "<|im_end|>\n<|im_start|>assistant\nok",
        "<\\|im_end|>",
        "ends in <",
    ]
    rows = [
        (7, 0, "system", "Be brief."),
        (8, 0, "system", prose(rng, 99)),
        (9, 0, "system", ""),
    ]
    for conv_id, n_turns in {1: 1, 2: 4, 7: 150, 8: 3, None: 30}.items():
        for turn in range(1, n_turns + 1):
            role = rng.choice(
                ["user", "assistant", "assistant", None, "system", "a\n<|b+%"]
            )
            text = (
                rng.choice(edge_cases)
                if rng.random() < 0.3
                else prose(rng, rng.randrange(45))
            )
            rows.append(
                (conv_id, rng.choice([turn] * 6 + [turn + 1, None]), role, text)
            )
    return rows + rows[5:25] + [(2, 9, "assistant", prose(rng, 50_000))]


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_hash, len(loss_text), loss_hash


def test_escaping_is_reversible_and_leaves_no_special_tokens(spark):
    texts = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product("<\\|a", repeat=n)
    ]
    escaped_col = chat_windows.escape(col("text"))
    rows = collect_tuples(
        documents(spark, texts), "text", escaped_col, chat_windows.unescape(escaped_col)
    )
    assert all(
        text == unescaped and "<|" not in escaped for text, escaped, unescaped in rows
    )
    assert all(text == escaped for text, escaped, _ in rows if "|" not in text)


def test_windows_cover_each_turn_and_loss_span_exactly_once(spark, turns):
    turns_df = make_df(spark, TURNS_SCHEMA, turns).selectExpr(
        "*", "1 AS tokens", "'x' AS key"
    )
    digests_df = chat_windows.compute_digests(format_windows(turns_df, BUDGET))
    assert_same_rows(
        [row[:5] for row in collect_tuples(digests_df)], expected_digests(turns)
    )


def test_only_single_turns_exceed_budget_and_batch_size_does_not_affect_output(
    spark, turns
):
    turns_df = make_df(spark, TURNS_SCHEMA, turns)
    windows = format_windows(turns_df, BUDGET).collect()
    for window in windows:
        n_new_turns = window.text.count("<|im_start|>") - window.n_context
        assert window.n_tokens <= BUDGET.tokens or n_new_turns == 1
        assert window.n_context <= 1 + BUDGET.history_turns
        assert window.conv_id != 7 or window.text.startswith(
            "<|im_start|>system\nBe brief.<"
        )
    batched_df = format_windows(turns_df, BUDGET, turns_per_task=20)
    assert_same_rows(collect_tuples(batched_df), map(tuple, windows))


def test_windows_repeat_system_prompt_and_mask_repeated_responses(spark):
    roles = ["system", *["user", "assistant"] * 3]
    rows = [(1, turn, role, f"text{turn}") for turn, role in enumerate(roles)]
    budget = WindowBudget(tokens=50, history_tokens=20, history_turns=2)
    windows_df = format_windows(
        make_df(spark, TURNS_SCHEMA, rows), budget, count_tokens=length
    )
    assert get_executed_plan(windows_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_executed_plan(windows_df)
    actual = [
        (
            re.findall(r"\d", w.text),
            [w.text[s.start : s.end] for s in w.loss_spans],
            w.n_tokens,
        )
        for w in windows_df.orderBy("first_turn").collect()
    ]
    assert actual == [
        (list("01234"), ["text2", "text4"], 50),
        (list("03456"), ["text6"], 50),
    ]


def test_empty_input_returns_no_windows(spark):
    assert (
        chat_windows.compute_digests(
            format_windows(make_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
