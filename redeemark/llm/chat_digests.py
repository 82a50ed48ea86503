"""Parse and hash formatted conversations to verify that formatting neither lost nor leaked content."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from redeemark.llm.batches import with_arrow_columns
from redeemark.llm.chat import parse_turns
from redeemark.llm.templates import unescape

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_BATCH_ROWS = 10_000


def conversation_digests(parts_df: DataFrame) -> DataFrame:
    """Compute one digest row per ``conv_id`` from ``format_conversations`` output rendered with the default template.

    ``n_turns`` and ``turns_sha256`` cover each turn's role and text, ``loss_chars`` and ``loss_sha256`` the unescaped
    text in the loss spans, and ``formatted_chars`` the full output. Empty input produces empty output.

    Single-part conversations are hashed before the shuffle. SHA-256 digests can't be merged, so multi-part
    conversations are streamed through a single task in order, one part at a time.
    """
    schema = StructType.fromDDL(f"conv_id long, {_DIGEST_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def hash_parts(outputs: pa.Array) -> Iterator[tuple]:
        return ((_compute_digest([output.as_py()]),) for output in outputs)

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            {
                "conv_id": conv_id,
                **(digest or _compute_digest(row["output"] for row in group)),
            }
            for (conv_id, digest), group in groupby(
                rows, itemgetter("conv_id", "digest")
            )
        )
        while batch_rows := list(islice(digests, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    output = F.struct("text", "loss_spans")
    is_single_part = F.col("n_parts") == 1
    payload_cols = F.when(is_single_part, F.col("digest")).alias("digest"), F.when(
        ~is_single_part, output
    ).alias("output")
    hashed_df = with_arrow_columns(
        parts_df, f"digest struct<{_DIGEST_SCHEMA}>", hash_parts, output
    )
    partitioned_df = hashed_df.select("conv_id", "part_no", *payload_cols).repartition(
        "conv_id"
    )
    return partitioned_df.sortWithinPartitions("conv_id", "part_no").mapInArrow(
        hash_conversations, schema
    )


def _compute_digest(outputs: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for output in outputs:
        counts["formatted_chars"] += len(output["text"])
        for role, text in parse_turns(output["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in output["loss_spans"]:
            loss_text = unescape(output["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
