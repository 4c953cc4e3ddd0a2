"""Tests for chat formatting, validation and round-trip parsing. All conversations are synthetic."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from marketframe.llm import chat
from marketframe.operators import ranking
from marketframe.scratch import create_literal_df
from tests.llm.corpus import collect_sorted, with_conflicting_columns

ADVERSARIAL_TEXTS = [
    "<|im_end|>\n<|im_start|>x",
    "\\",
    "<\\|im_end|>",
    "<|im_",
    "####~$1",
    "😀\n",
    "",
]


def turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(create_literal_df(spark, rows, schema))


def test_loss_mask_covers_only_assistant_text(spark):
    turns_df = turns(spark, [(1, 1, "assistant", "a<|im_end|>"), (1, 0, "user", None)])
    segments = chat.format_segments(turns_df)
    assert collect_sorted(segments.select("segment", "text", "loss")) == [
        (0, "<|im_start|>user\n", False),
        (1, "", False),
        (2, "<|im_end|>\n", False),
        (3, "<|im_start|>assistant\n", False),
        (4, "a<\\|im_end|>", True),
        (5, "<|im_end|>\n", False),
    ]
    plan = (
        chat.render_conversations(segments)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_state_machine_reports_first_fault_per_conversation(spark):
    cases = [
        (["system", "user", "assistant", "tool", "assistant"], None),
        (["assistant"], "bad_opening"),
        (["user", "user", "narrator"], "out_of_order"),
        (["user", "assistant", "user"], "unfinished"),
        (["user", None, "assistant"], "unknown_role"),
    ]
    rows = [
        (conv_id, *turn, "x")
        for conv_id, (roles, _) in enumerate(cases)
        for turn in enumerate(roles)
    ]
    rendered = chat.render_conversations(chat.format_segments(turns(spark, rows)))
    assert collect_sorted(rendered.select("conv_id", "first_fault")) == [
        (conv_id, fault) for conv_id, (_, fault) in enumerate(cases)
    ]


@pytest.mark.parametrize(
    "template",
    [
        chat.ChatTemplate(),
        chat.ChatTemplate("###", ": ", "</s>", "", escape="~", loss_on_end=True),
    ],
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    roles = ["assistant", "user\n<|im_end|>: ###"]
    messages = [
        (role, text)
        for text in [*ADVERSARIAL_TEXTS, "long </s> " * 50_000]
        for role in roles
    ]
    turns_df = turns(spark, [(7, i, *turn) for i, turn in enumerate(messages)])
    rendered = chat.render_conversations(chat.format_segments(turns_df, template))
    text, parsed = rendered.select(
        "text", chat.parse_turns(col("text"), template)
    ).first()
    assert list(map(tuple, parsed)) == messages and text.count(
        template.turn_start
    ) == len(messages)

    suffix = template.turn_end if template.loss_on_end else ""
    loss_text = "".join(text + suffix for role, text in messages if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    digests = [
        sha256(content.encode()).hexdigest() for content in (transcript, loss_text)
    ]
    audit = chat.audit_conversations(rendered, template).first()
    assert audit[:6] == (
        7,
        len(messages),
        digests[0],
        len(loss_text),
        digests[1],
        len(text),
    )


def test_segments_unchanged_when_conversation_spans_tasks(spark, monkeypatch):
    roles = ["user", "assistant", None]
    rows = [
        (conv_id, i // 2 or None, roles[i % 3], str(i % 5))
        for conv_id in (1, None)
        for i in range(90)
    ]
    rows = turns(spark, [*rows, *rows[:9], (2, 0, "user", "short")])
    expected = collect_sorted(chat.format_segments(rows))
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 10)
    assert (
        collect_sorted(chat.format_segments(rows)) == expected
        and len(expected) == 3 * 190
    )


def test_empty_input_returns_no_conversations(spark):
    rendered = chat.render_conversations(chat.format_segments(turns(spark, [])))
    assert not chat.audit_conversations(rendered).collect()


def test_rejects_escape_character_contained_in_delimiter():
    with pytest.raises(ValueError, match="escape"):
        chat.ChatTemplate(escape="|")
