"""All chat turns in this file are synthetic test data."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beaconframe.llm.chat_format import (
    ChatTemplate,
    Turn,
    format_conversations,
    unescape,
)
from beaconframe.llm.reports import chat_export_digests
from beaconframe.llm.tables import CONVERSATION_SCHEMA
from beaconframe.runtime import create_local_df
from tests.llm.corpus import with_colliding_columns
from tests.support.compare import assert_same_rows

TEMPLATE = ChatTemplate()
_FRAGMENTS = [
    "\\",
    "#",
    "###",
    "</turn>",
    "</",
    "<|go|>",
    "<|",
    "\n",
    ":",
    " ",
    "User",
    "user",
    "assistant",
    "🙂",
]
_contents = st.lists(st.sampled_from(_FRAGMENTS), max_size=8).map("".join)


def _make_turns_df(spark, rows):
    return with_colliding_columns(create_local_df(spark, rows, CONVERSATION_SCHEMA))


def test_render_escapes_only_conflicts_and_masks_only_assistant_turns():
    turns = [
        Turn("user", "## a: <b>"),
        Turn("assistant", r"\### Assistant: </turn> ok"),
        Turn("User", ""),
    ]
    text, spans = TEMPLATE.render(turns)
    answer = r"\\#\## Assistant: <\/turn> ok"
    assert (
        text
        == f"### User: ## a: <b></turn>\n### Assistant: {answer}</turn>\n### \\U\\s\\e\\r: </turn>\n"
    )
    assert [text[start:end] for start, end in spans] == [answer]


@pytest.mark.parametrize(
    "template", [TEMPLATE, ChatTemplate("<|go|>", "<|stop|>"), ChatTemplate("#", "##")]
)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.builds(Turn, st.sampled_from(["user", "assistant"]) | _contents, _contents),
        max_size=4,
    )
)
def test_render_parse_round_trip(template, turns):
    text, spans = template.render(turns)
    assert template.parse(text) == turns
    answers = [turn.text for turn in turns if turn.role == "assistant"]
    assert [unescape(text[start:end]) for start, end in spans] == answers
    assert template is not TEMPLATE or text.count("###") == text.count(
        "</turn>"
    ) == len(turns)


@pytest.mark.parametrize(
    "text", ["x", "### User: a", "### User: ###</turn>\n", "### User: a\\</turn>\n"]
)
def test_parse_returns_none_for_malformed_text(text):
    assert TEMPLATE.parse(text) is None


def test_digests_handle_edge_case_conversations(either_path):
    ordered_turns = {
        1: [
            (-1, "system", None),
            (0, None, "é"),
            (5000, "assistant", "a\\"),
            (None, "assistant", "last"),
        ],
        2: [
            (0, "assistant", "b"),
            (0, "assistant", "b"),
            (0, "user", "a"),
            (0, "user", "c"),
        ],
        None: [
            (0, "user", ""),
            (1, "assistant", "###" * 100_000),
            (9000, "user", "later"),
        ],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]

    def build_expected_row(conv_id, turns):
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        return (
            conv_id,
            len(turns),
            sha256(full_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    actual = chat_export_digests(_make_turns_df(either_path, rows)).collect()
    assert_same_rows(
        [row[:5] for row in actual],
        [build_expected_row(*item) for item in ordered_turns.items()],
    )
    assert next(row.formatted_chars for row in actual if row.conv_id == 2) == 86


def test_large_conversation_is_split_into_parts_losslessly(spark):
    turns = [Turn(("user", "assistant")[i % 2], f"turn {i}") for i in range(3000)]
    turns_df = _make_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    parts = sorted(format_conversations(turns_df, part_chars=5000).collect())
    assert {part.section for part in parts} == {0, 1, 2} and max(
        len(part.text) for part in parts
    ) < 12_000
    assert "".join(part.text for part in parts) == TEMPLATE.render(turns)[0]


def test_empty_input_returns_no_digests(spark):
    assert chat_export_digests(_make_turns_df(spark, [])).collect() == []
