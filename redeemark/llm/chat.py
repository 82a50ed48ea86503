"""Apply chat templates to conversations and compute loss mask spans for supervised fine-tuning."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemark.llm.batches import text_or_empty, with_arrow_columns
from redeemark.llm.tables import materialize_stage
from redeemark.llm.templates import ChatTemplate, unescape
from redeemark.operators.joins import lookup
from redeemark.operators.ordering import with_running_totals

INSTRUCTION_TEMPLATE = ChatTemplate(
    source="""
        {{- bos_token -}}
        {%- for message in messages -%}
            {%- set content = message.content | escape -%}
            {%- if message.role == 'user' -%}
                [INST] {{ content }} [/INST]
            {%- elif message.role == 'assistant' -%}
                [REPLY] {% generation %}{{ content }}{% endgeneration %} {{ eos_token }}
            {%- else -%}
                [ROLE] {{ message.role | escape }} [NOTE] {{ content }} [/NOTE]
            {%- endif -%}
        {%- endfor -%}
        {%- if add_generation_prompt %}[REPLY] {% endif -%}
    """,
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[NOTE]",
        "[/NOTE]",
    ),
    constants={"bos_token": "<s>", "eos_token": "</s>", "add_generation_prompt": False},
)

_INSTRUCTION_TURN = re.compile(
    r"(?:\[(INST|REPLY)\]|\[ROLE\] (.*?) \[NOTE\]) (.*?) (?:\[/INST\]|</s>|\[/NOTE\])",
    re.DOTALL,
)
_MARKER_TO_ROLE = {"INST": "user", "REPLY": "assistant"}


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_part: int = 256,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows into ``text`` and ``loss_spans``, with offsets in code points.

    Conversations longer than ``turns_per_part`` turns are rendered across tasks and returned as ``n_parts`` rows.
    Concatenating them in ``part_no`` order gives the full text. Span offsets are relative to the start of each part.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls last), then role, then text. Duplicate
    rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input produces empty output. Each part is rendered in memory by a single task, so a very long text needs
    several times its size.
    """
    # Fail fast on an invalid template, before any task starts.
    template.compile()

    def render_parts(
        parts: pa.Array, part_numbers: pa.Array, turn_counts: pa.Array
    ) -> Iterator[tuple]:
        render = template.compile()
        for messages, part_no, total_turns in zip(
            parts, part_numbers.to_pylist(), turn_counts.to_pylist()
        ):
            output = render(messages.as_py(), part_no * turns_per_part, total_turns)
            yield output.text, output.generated

    schema_ddl = "text string, loss_spans array<struct<start: long, end: long>>"
    input_cols = map(F.col, ("messages", "part_no", "turns_total"))
    rendered_df = with_arrow_columns(
        _parts(turns_df, turns_per_part), schema_ddl, render_parts, *input_cols
    )
    n_parts = F.ceil(F.col("turns_total") / turns_per_part).alias("n_parts")
    return rendered_df.select("conv_id", "part_no", n_parts, "text", "loss_spans")


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a conversation or part rendered with ``INSTRUCTION_TEMPLATE`` into (role, original text) pairs."""
    turns = _INSTRUCTION_TURN.findall(text)
    return [
        (_MARKER_TO_ROLE.get(marker, unescape(role)), unescape(content))
        for marker, role, content in turns
    ]


def _parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Group turns into parts with sorted ``messages``. Only long conversations need distributed row numbering."""
    role, content = (
        F.make_valid_utf8(text_or_empty(name)) for name in ("role", "text")
    )
    message = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        role.alias("role"),
        content.alias("content"),
    )
    messages_df = turns_df.select("conv_id", message.alias("message"))
    long_ids_df = materialize_stage(
        messages_df.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_part)
        .select("conv_id")
    )
    sorted_messages = F.sort_array(F.collect_list("message")).alias("messages")

    short_groups = lookup(messages_df, long_ids_df, ["conv_id"], "anti").groupBy(
        "conv_id", F.lit(0).cast("long").alias("part_no")
    )
    short_parts_df = short_groups.agg(
        F.count("*").alias("turns_total"), sorted_messages
    )
    if long_ids_df.isEmpty():
        return short_parts_df
    long_conversations_df = lookup(
        messages_df, long_ids_df, ["conv_id"], "semi"
    ).withColumn("turns", F.lit(1))
    numbered_df = with_running_totals(
        long_conversations_df, ["conv_id"], F.col("message"), ["turns"]
    )
    part_no = F.floor(F.col("turns_before") / turns_per_part).alias("part_no")
    return short_parts_df.unionByName(
        numbered_df.groupBy("conv_id", part_no, "turns_total").agg(sorted_messages)
    )
