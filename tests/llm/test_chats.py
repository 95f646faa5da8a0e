"""Tests for reducing chat events to messages and rendering them. All conversations here are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedyard.llm.chat_templates import (
    CHATML_TEMPLATE,
    INSTRUCT_TEMPLATE,
    TurnDelimiters,
    ChatTemplate,
)
from feedyard.llm.chats import (
    KINDS,
    messages_to_events,
    reduce_events_to_messages,
    compute_round_trip_digests,
    render_conversations,
)
from feedyard.llm.queries import formatted_chats
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import (
    sort_records,
    read_feed_records,
    final_plan,
    create_df,
    rows,
    sample_dir,
)

EVENTS_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)
MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def replay_events(events):
    """Apply the events sequentially, as the chat service did, and return the resulting messages."""
    roles, texts = {}, {}
    unique_events = {
        (*event[:4], event[5] or "") for event in events if event[3] in KINDS
    }
    for conv_id, _, turn, kind, text in sorted(
        unique_events, key=lambda e: (e[1] is not None, e[1], e[3] == "delta", *e[3:])
    ):
        previous_text = texts.get((conv_id, turn), "")
        if kind == "delta":
            texts[conv_id, turn] = (
                None if previous_text is None else previous_text + text
            )
        else:
            texts[conv_id, turn] = None if kind == "delete" else text
    role_events = [
        event for event in events if event[3] in KINDS and event[4] is not None
    ]
    for conv_id, _, turn, _, role, _ in sorted(
        role_events, key=lambda e: (e[1] is not None, e[1], e[4])
    ):
        roles[conv_id, turn] = role
    return sort_records(
        (*key, roles.get(key, ""), text)
        for key, text in texts.items()
        if text is not None
    )


def reference_digests(messages):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in messages:
        turns_by_conv[conv_id].append((turn is None, turn, role or "", text or ""))
    digests = []
    for conv_id, turns in turns_by_conv.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        digests.append((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    return sort_records(digests)


def collect_digests(rendered_df, template=INSTRUCT_TEMPLATE):
    return rows(
        compute_round_trip_digests(rendered_df, template).drop("formatted_chars")
    )


def generate_event_log(seed):
    """Generate a skewed event log with duplicates, in which one conversation has a third of the events."""
    rng = random.Random(seed)
    events = [
        (
            rng.choice([0] * 6 + [None, *range(1, 12)]),
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(-3, 9)]),
            rng.choice([*KINDS, *["delta"] * 8, "rating", None]),
            rng.choice([None, None, "user", "assistant", "tool"]),
            rng.choice([None, "", "a", "b ", "😀", "</", "s>"]),
        )
        for _ in range(1500)
    ]
    return events + rng.sample(events, 200)


def test_renders_deltas_edits_and_regenerations_as_one_text_with_loss_spans(spark):
    events = [
        (1, 1, 0, "message", "system", "Be brief."),
        (1, 2, 1, "message", "user", "Wat is 😀?"),
        (1, 3, 2, "message", "assistant", None),
        (1, 4, 2, "delta", None, "No idea"),
        (1, 5, 1, "edit", None, "What is 😀 or </s>?"),
        (1, 6, 2, "regenerate", None, "A "),
        (1, 7, 2, "delta", None, "face"),
        (1, 7, 2, "delta", None, "face"),
        (1, 8, 2, "delta", None, "."),
        (1, 9, 3, "message", "user", "oops"),
        (1, 10, 3, "delete", None, None),
    ]
    messages_df = reduce_events_to_messages(
        create_df(spark, EVENTS_SCHEMA, reversed(events))
    )
    prompt = (
        r"[SYSTEM_PROMPT]Be brief.[/SYSTEM_PROMPT][INST]What is 😀 or <\/s>?[/INST]"
    )
    assert rows(render_conversations(messages_df)) == [
        (1, 0, True, 3, f"{prompt}A face.</s>", [{"start": len(prompt), "length": 7}])
    ]
    assert rows(
        render_conversations(messages_df, learn_closing=True), "loss_spans"
    ) == [([{"start": len(prompt), "length": 11}],)]


@pytest.mark.parametrize(("turns_per_part", "busy_events"), [(1024, 4096), (4, 3)])
def test_random_log_matches_sequential_replay_regardless_of_splitting(
    spark, turns_per_part, busy_events
):
    events = generate_event_log(1)
    messages_df = reduce_events_to_messages(
        create_df(spark, EVENTS_SCHEMA, events), turns_per_part, busy_events
    )
    assert rows(messages_df, "conv_id", "turn", "role", "text") == replay_events(events)
    assert collect_digests(render_conversations(messages_df)) == reference_digests(
        replay_events(events)
    )
    assert (
        render_conversations(messages_df).agg(F.max("n_turns")).first()[0]
        <= turns_per_part
    )


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, CHATML_TEMPLATE])
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    rng = random.Random(2)
    fragments = [
        part
        for control in template.controls
        for part in (control, control[0], control[1:], control[:-1])
    ]
    texts = [
        "".join(rng.choices([*fragments, "\\", "\\", "\n", "$0", "%"], k=n % 7))
        for n in range(1500)
    ]
    roles = ["user", "assistant", "system", *texts[:9]]
    messages = [(n // 5, n, rng.choice(roles), text) for n, text in enumerate(texts)]
    messages_df = create_df(spark, MESSAGES_SCHEMA, messages)

    escaped = [
        text for (text,) in rows(messages_df.select(template.escape(F.col("text"))))
    ]
    assert not [
        text
        for text in escaped
        if any(control in text for control in template.controls)
    ]
    assert collect_digests(
        render_conversations(
            reduce_events_to_messages(messages_to_events(messages_df)), template
        ),
        template,
    ) == reference_digests(messages)


def test_ordinary_text_is_not_escaped(spark):
    code = r"if a[0] < b: print('\n<b>\\')"
    assert rows(spark.range(1).select(INSTRUCT_TEMPLATE.escape(F.lit(code)))) == [
        (code,)
    ]


@pytest.mark.parametrize(
    ("controls", "closing"),
    [(["<<END>>"], "<<END>>"), (["<e>"], "\n"), (["<e", "<e>"], "<e>"), (["#"], "#")],
)
def test_rejects_template_that_cannot_round_trip(controls, closing):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(controls, TurnDelimiters("", closing))


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "long </s> text " * 100_000]
    messages = [(n % 2, n // 4, "assistant", text) for n, text in enumerate(texts)]
    messages += [
        (None, None, None, "last"),
        (None, 7, "user", "b"),
        (None, 7, "user", "a"),
        (2, 0, None, None),
    ]
    events_df = with_conflicting_columns(
        messages_to_events(create_df(spark, MESSAGES_SCHEMA, messages + messages[:3]))
    )
    events_df = events_df.selectExpr(
        "*", "1 AS part", "2 AS message", "3 AS restart", "4 AS count"
    )
    assert collect_digests(
        render_conversations(reduce_events_to_messages(events_df))
    ) == reference_digests(messages)
    assert (
        collect_digests(
            render_conversations(reduce_events_to_messages(events_df.limit(0)))
        )
        == []
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = final_plan(
        render_conversations(
            reduce_events_to_messages(
                create_df(spark, EVENTS_SCHEMA, generate_event_log(3))
            )
        )
    )
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_sample_conversations_round_trip(spark):
    data_dir = sample_dir("sf0.01")
    messages = [
        tuple(record.values())
        for record in read_feed_records(data_dir, "conversations")
    ]
    assert collect_digests(formatted_chats(spark, data_dir)) == reference_digests(
        messages
    )
