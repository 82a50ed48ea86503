"""Tests for chat templates and conversation formatting. All conversations are synthetic."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from redeemark.llm.chat import INSTRUCTION_TEMPLATE, format_conversations, parse_turns
from redeemark.llm.template_syntax import Constant, For, Name, TemplateError, Output
from redeemark.llm.templates import ChatTemplate, unescape
from tests.llm.corpora import table, with_conflicting_columns

MESSAGES = [{"role": "user", "content": " Hi "}, {"role": "assistant", "content": "Yo"}]
EDGE_CASE_CONTENT = st.lists(
    st.sampled_from(
        [*INSTRUCTION_TEMPLATE.controls, "\\", "<", "[", "/s>", " ", "\n", "😀", "a"]
    )
).map("".join)
RENDER = INSTRUCTION_TEMPLATE.compile()


def wrap_in_message_loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            wrap_in_message_loop(
                "{{ m['role'] | upper ~ ':' + m.content | trim }}{{ '\\n' if not loop.last }}"
            ),
            "USER:Hi\nASSISTANT:Yo",
        ),
        (
            wrap_in_message_loop(
                "{{ loop.index0 % 2 == 0 and 'even' or 'odd' }}{{ 5 - 2 - loop.index }}"
            ),
            "even2odd1",
        ),
        (
            wrap_in_message_loop(
                "{% if m.role not in ['user'] %}a{% elif loop.first %}b{% else %}c{% endif %}"
            ),
            "ba",
        ),
        (
            wrap_in_message_loop(
                "{{ m.name | default('}}') }}{{ m.content[-1] }}{{ m.keys }}"
            ),
            "}} }}o",
        ),
        (
            wrap_in_message_loop(
                "{% for n in [1, 2] %}{{ n }}/{{ loop.length }} {% endfor %}"
            ),
            "1/2 2/2 " * 2,
        ),
        (
            "{% set x = 1 %}"
            + wrap_in_message_loop(
                "{% if loop.first %}{% set x = 2 %}{% endif %}{{ x }}"
            )
            + "{{ x }}",
            "211",
        ),
        ("a {#- note -#} b {{- 'c' }} " + wrap_in_message_loop(""), "abc "),
    ],
)
def test_rendering(source, expected):
    assert ChatTemplate(source).compile()(MESSAGES).text == expected


def test_folds_constants_and_eliminates_dead_branches():
    source = "{% set mark = '<' ~ name | upper %}{{ mark + '>' }}{% if verbose and 1 < 2 %}long{% else %}!{% endif %}"
    template = ChatTemplate(
        source + wrap_in_message_loop("{{ m if true else 0 }}"),
        constants={"name": "bot", "verbose": False},
    )
    assert template.folded() == (
        Output(Constant("<BOT>!")),
        For("m", Name("messages"), (Output(Name("m")),)),
    )


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.__class__ }}",
        "{{ open }}",
        "{{ m | eval }}",
        "{{ m.get('role') }}",
        "{{ m.role.format }}",
        "{{ '%9999999s' % m }}",
        "{{ messages }}",
        "{{ 1 + }}",
        "{{ 'open }}",
        "{# open",
        "{% if m %}",
        "{% include 'file' %}",
        "{% endfor %}{% for m in messages %}",
        "{{ " + "(" * 5000 + " }}",
    ],
    ids=lambda body: body[:30],
)
def test_rejects_malformed_templates_and_sandbox_escapes(body):
    with pytest.raises(TemplateError):
        ChatTemplate(wrap_in_message_loop(body)).compile()(MESSAGES)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | EDGE_CASE_CONTENT,
            EDGE_CASE_CONTENT,
        )
    )
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_turns(turns):
    output = RENDER([{"role": role, "content": text} for role, text in turns])
    assert parse_turns(output.text) == turns
    masked = [output.text[start:end] for start, end in output.generated]
    assert list(map(unescape, masked)) == [
        text for role, text in turns if role == "assistant"
    ]
    assert not any(
        control in text for text in masked for control in INSTRUCTION_TEMPLATE.controls
    )


def test_formats_edge_case_turns(spark):
    long_text = "é</s>" * 100_000
    turns = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
    ]
    turns += [
        (None, 0, "assistant", long_text),
        (2, 5, "assistant", "😀"),
        (2, -1, "user", ""),
    ]
    actual = format_conversations(
        with_conflicting_columns(
            table(spark, "conversations", turns), "message", "part_no"
        )
    ).collect()
    by_id = {row.conv_id: row for row in actual}
    assert parse_turns(by_id[1].text) == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert parse_turns(by_id[None].text) == [("assistant", long_text)]
    assert by_id[2] == (2, 0, 1, "<s>[INST]  [/INST][REPLY] 😀 </s>", [(26, 27)])
    assert format_conversations(table(spark, "conversations")).collect() == []


def test_long_conversation_parts_concatenate_to_full_text(spark):
    template = replace(
        INSTRUCTION_TEMPLATE,
        source="<"
        + wrap_in_message_loop("{{ loop.index }}/{{ loop.length }}={{ m.content }} ")
        + ">",
    )
    turns = [
        (conv_id, 10 * turn, "user", f"t{turn}")
        for conv_id, count in ((1, 100), (2, 8))
        for turn in range(count)
    ]
    parts = sorted(
        format_conversations(
            table(spark, "conversations", turns), template, turns_per_part=8
        ).collect()
    )
    assert [row[:3] for row in parts] == [
        *((1, part_no, 13) for part_no in range(13)),
        (2, 0, 1),
    ]
    assert (
        "".join(row.text for row in parts[:13])
        == "<" + "".join(f"{n + 1}/100=t{n} " for n in range(100)) + ">"
    )
