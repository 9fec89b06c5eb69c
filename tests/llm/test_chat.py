"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import column, columns, records
from wickline.llm.chat import (
    HEADED_TURNS,
    TURNS_PER_PART,
    digest_conversations,
    format_conversations,
)
from wickline.llm.tables import SCHEMAS
from wickline.session import configured
from wickline.sources.tables import create_small_df

TAGGED_TURNS = replace(
    HEADED_TURNS,
    opening="<|start|>",
    separator="\n",
    closing="<|end|>",
    controls=("<|", "|>"),
)


def create_turns_df(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, SCHEMAS["conversations"])
    ).repartition(3)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_loss_mask_covers_only_assistant_text(spark):
    turns_df = create_turns_df(
        spark, [(1, 1, "assistant", r"\ </turn>"), (1, 0, "user", "### User: hi")]
    )
    (actual,) = records(format_conversations(turns_df))
    assert (
        actual["text"]
        == "### User: \\0 User: hi</turn>\n### Assistant: \\e \\1</turn>\n"
    )
    assert "".join(column(actual["segments"], "text")) == actual["text"]
    assert column(actual["segments"], "loss") == [
        False,
        False,
        False,
        False,
        True,
        False,
    ]


@pytest.mark.parametrize("template", [HEADED_TURNS, TAGGED_TURNS])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *"\\e01#<|>\n: +%",
        "###",
        "</turn>",
        "</tur",
        "### Assistant: ",
        "<|end|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(4000)]
    texts += [*EDGE_CASE_TEXTS, "long " * 200_000]
    roles = ["user", "assistant", "assistant", "Assistant", None, "a: b</turn>\n+?"]
    conv_ids = [None, *range(30), *[99] * 20]
    rows = [
        (rng.choice(conv_ids), n - 300, rng.choice(roles), text)
        for n, text in enumerate(texts)
    ]
    parts_df = format_conversations(create_turns_df(spark, rows), template)
    assert parts_df.filter("conv_id = 99").count() > 5
    actual = records(digest_conversations(parts_df, template))
    assert len(actual) == len(set(conv_ids))
    for row in actual:
        turns = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == row["conv_id"]
        ]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        )
        assert (row["loss_chars"], row["loss_sha256"]) == (
            len(loss_text),
            sha256(loss_text),
        )


def test_state_machine_validates_role_order_across_parts(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
    orders = dict.fromkeys(["u", "suaua", "uata", "ua" * 400], True)
    invalid_orders = ["a", "uu", "uas", "ut", "u?", "ua" * 128 + "au", "a" + "ua" * 300]
    orders |= dict.fromkeys(invalid_orders, False)
    rows = [
        (n, turn, roles[r], "x")
        for n, order in enumerate(orders)
        for turn, r in enumerate(order)
    ]
    actual = records(
        digest_conversations(format_conversations(create_turns_df(spark, rows))),
        "conv_id",
    )
    assert column(actual, "valid_order") == list(orders.values())


def test_state_machine_matches_regex_for_all_orders_up_to_five_turns(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "o": "other"}
    orders = [
        "".join(order)
        for length in range(1, 6)
        for order in product(roles, repeat=length)
    ]
    rows = [
        (n, turn, roles[r], "x")
        for n, order in enumerate(orders)
        for turn, r in enumerate(order)
    ]
    actual = records(format_conversations(create_turns_df(spark, rows)), "conv_id")
    expected = [bool(re.fullmatch("s?(u(a[ut])*a?)?", order)) for order in orders]
    assert column(actual, "valid_order") == expected


def test_handles_ties_duplicates_null_turns_and_empty_input(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    actual = records(
        digest_conversations(format_conversations(create_turns_df(spark, rows)))
    )
    expected = sha256("user\na\nuser\na\nuser\nb\nuser\nz\n")
    assert columns(actual, "turns_sha256", "loss_chars", "valid_order") == [
        (expected, 0, False)
    ]
    assert (
        digest_conversations(format_conversations(create_turns_df(spark, []))).collect()
        == []
    )


@pytest.mark.parametrize("conv_id, turn", [(1, 0), (None, None)])
def test_many_tied_turns_are_split_into_bounded_parts(
    spark, as_if_large, conv_id, turn
):
    messages = [("user" if n % 3 else "assistant", f"é{n % 2500}") for n in range(3000)]
    messages += [("user", "same start " * 30 + str(n)) for n in range(600)]
    parts_df = format_conversations(
        create_turns_df(spark, [(conv_id, turn, *msg) for msg in messages])
    )
    actual = records(parts_df, "part")
    assert len({part >> 32 for part in column(actual, "part")}) > 8
    assert set(column(actual, "n_parts")) == {len(actual)}
    assert max(map(len, column(actual, "segments"))) == 3 * TURNS_PER_PART
    expected = (
        f"### {role.title()}: {text}</turn>\n" for role, text in sorted(messages)
    )
    assert "".join(column(actual, "text")) == "".join(expected)


def test_one_out_of_order_turn_invalidates_all_parts_of_conversation(
    spark, as_if_large
):
    rows = [
        (conv_id, n, ("user", "assistant")[n % 2], "x")
        for conv_id in (1, 2)
        for n in range(4000)
    ]
    rows.remove((2, 3001, "assistant", "x"))
    actual = records(format_conversations(create_turns_df(spark, rows)))
    assert len({part >> 32 for part in column(actual, "part")}) > 8
    assert set(columns(actual, "conv_id", "valid_order")) == {(1, True), (2, False)}


@pytest.mark.parametrize("length", [2, 4000])
def test_texts_are_shuffled_once_without_broadcast(spark, as_if_large, length):
    turns_df = spark.range(4000).selectExpr(
        f"id div {length} AS conv_id",
        "id AS turn",
        "'user' AS role",
        "string(id) AS text",
    )
    static_plan_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, static_plan_conf):
        plan = (
            format_conversations(turns_df)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    text_side_lines = [
        line for line in plan.splitlines() if line.lstrip().startswith(":")
    ]
    assert sum("Exchange" in line for line in text_side_lines) == 1


@pytest.mark.parametrize(
    "change", [{"closing": "###"}, {"closing": "\n"}, {"controls": ("end",)}]
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        replace(HEADED_TURNS, **change)
