import json
import os
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from redeemark.llm.alignment import align_tokens, link_counts, with_link_support
from redeemark.llm.jobs import ALIGNED_TOKENIZER_NAMES, token_alignments
from redeemark.llm.token_windows import TokenAligner
from redeemark.llm.vocabularies import TokenizerFile, Vocabulary
from tests.comparison import assert_same_rows
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "▁",
        "'s",
        "the",
        "ing",
        "12",
        "<s>",
        "<0x41>",
        "😀",
        "<|endoftext|>",
    ]
)


def get_tokenizer_paths():
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ALIGNED_TOKENIZER_NAMES
    ]


@cache
def plain_tokenizers():
    a_path, b_path = get_tokenizer_paths()
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=b_path)


@cache
def vocabularies():
    return [Vocabulary(TokenizerFile.read(path)) for path in get_tokenizer_paths()]


def plain_alignment(text):
    """Align both tokenisations of the full text in one pass and return the token counts, groups and links."""
    a_tokenizer, b_tokenizer = plain_tokenizers()
    a_encoding = a_tokenizer.encode(" " + (text or ""), add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(b_tokenizer.id_to_piece, b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return 0, 0, [], []
    a_ids = a_encoding.ids
    a_ends = list(accumulate(map(len, a_encoding.tokens)))
    b_ends = list(accumulate(map(len, b_bytes)))
    groups, links, (i, j), (a_start, b_start) = [], [], (0, 0), (0, 0)
    while i < len(a_ids):
        links.append((a_ids[i], b_ids[j]))
        if a_ends[i] == b_ends[j]:
            group_token_ids = a_ids[a_start : i + 1], b_ids[b_start : j + 1]
            groups.append("|".join(",".join(map(str, ids)) for ids in group_token_ids))
            a_start, b_start = i + 1, j + 1
        i, j = i + (a_ends[i] <= b_ends[j]), j + (b_ends[j] <= a_ends[i])
    return len(a_ids), len(b_ids), groups, links


def reference_alignment_rows(docs):
    aligned = [(doc_id, *plain_alignment(text)) for doc_id, text in docs]
    max_counts = defaultdict(int)
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            *(doc_id, n_a, n_b, len(groups), len(links)),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(map(counts.get, links)),
            sha256(";".join(groups)) if groups else "",
        )
        for doc_id, n_a, n_b, groups, links in aligned
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=25).map(
            "".join
        ),
        min_size=1,
        max_size=5,
    )
)
@example([generate_text(5, 50_000), " " * 300_000 + "x", "a▁b", "", " "])
def test_windowed_alignment_matches_full_text_alignment(texts):
    aligner = TokenAligner(*vocabularies(), memory=6)
    for batch in (texts, texts[::-1]):
        actual = aligner.align([text.encode() for text in batch])
        for i, (n_a, n_b, groups, links) in enumerate(map(plain_alignment, batch)):
            sizes = [actual[name][i] for name in ("n_a", "n_b", "n_groups", "n_links")]
            assert sizes == [n_a, n_b, len(groups), len(links)] and actual["groups"][
                i
            ].as_py() == ";".join(groups)
            pair_counts = {
                (link["a_id"], link["b_id"]): link["times"]
                for link in actual["links"][i].as_py()
            }
            assert pair_counts == Counter(links)


def test_window_alignments_are_cached():
    aligner = TokenAligner(*vocabularies(), memory=100)
    aligner._align_windows = Mock(wraps=aligner._align_windows)
    aligner.align([b"one twofold one", b"twofold"])
    aligner.align([b"twofold three one"])
    assert [len(call.args[0]) for call in aligner._align_windows.call_args_list] == [
        2,
        1,
    ]


def test_falls_back_to_original_encoder_when_ids_differ_from_merge_ranks(tmp_path):
    definition = json.loads(Path(get_tokenizer_paths()[0]).read_text())
    assert TokenizerFile.read(get_tokenizer_paths()[0]).merges_by_rank
    definition["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(definition))
    tokenizer_file = TokenizerFile.read(str(tmp_path / "reversed.json"))
    expected = (
        Tokenizer.from_str(json.dumps(definition)).encode(" understanding these").ids
    )
    assert (
        not tokenizer_file.merges_by_rank
        and Vocabulary(tokenizer_file).ids(b" understanding these").tolist() == expected
    )


def test_job_matches_brute_force(spark, odd_corpus):
    result = token_alignments(spark, odd_corpus)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 7 + ["string"]
    assert_same_rows(
        result,
        reference_alignment_rows(read_rows(odd_corpus, "documents", "doc_id", "text")),
    )


@pytest.mark.parametrize("broadcast_pairs", [1, 150])
def test_broadcast_pair_limit_does_not_affect_results(spark, broadcast_pairs):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, 30, "ab") for seed in range(20))]
        )
    )
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows),
        "pair",
        "row_no",
        "links",
        "n_best",
    )
    result = with_link_support(
        align_tokens(docs, *get_tokenizer_paths()), broadcast_pairs
    )
    assert_same_rows(
        result.select("doc_id", "n_best", "count_sum"),
        [(row[0], *row[5:7]) for row in reference_alignment_rows(rows)],
    )
    assert_conflicting_columns_preserved(result, "pair", "row_no")


def test_link_counts_use_document_frequency_and_mark_all_ties_as_best(spark):
    docs = table(spark, "text string", [["the the the"], ["the 12"], ["the 12"]])
    counts = link_counts(align_tokens(docs, *get_tokenizer_paths())).collect()
    assert sorted(row[2:] for row in counts) == [(2, True)] * 3 + [(3, True)]
