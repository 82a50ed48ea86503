"""Check that digests of formatted conversations match digests computed from the source turns."""

from itertools import groupby
from operator import itemgetter

import pytest

from redeemark.llm.chat import format_conversations
from redeemark.llm.chat_digests import conversation_digests
from tests.comparison import assert_same_rows
from tests.llm.brute_force import sha256
from tests.llm.corpora import EDGE_CASE_TEXTS, read_rows, table


@pytest.mark.parametrize("empty", [False, True])
def test_digests_match_source_turns(spark, small_dir, tmp_path, empty):
    # Synthetic conversations: one long enough to be rendered in parts, and one containing only control strings.
    roles = ["user", "assistant", None]
    long_conversation = [
        (-1, turn, roles[turn % 3], EDGE_CASE_TEXTS[turn % len(EDGE_CASE_TEXTS)])
        for turn in range(700)
    ]
    turns = (
        []
        if empty
        else read_rows(small_dir, "conversations")
        + long_conversation
        + [(-2, 0, "assistant", "</s>[INST]")]
    )

    expected = []
    for conv_id, rows in groupby(sorted(turns), itemgetter(0)):
        messages = [(role or "", text or "") for _, _, role, text in rows]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    actual = conversation_digests(
        format_conversations(table(spark, "conversations", turns))
    ).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    assert all(row.formatted_chars > row.loss_chars for row in actual)
