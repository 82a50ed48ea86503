import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from redeemark.llm.automaton import Automaton
from redeemark.llm.batches import sizes_to_offsets
from redeemark.llm.contamination import drop_contaminated, with_benchmark_hits
from redeemark.llm.jobs import benchmark_overlap
from redeemark.llm.tables import corpus_table
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.plans import get_final_plan


def test_job_matches_brute_force(spark, odd_corpus):
    docs = read_rows(odd_corpus, "documents", "doc_id", "text")
    expected = brute_force.benchmark_overlap(docs, read_rows(odd_corpus, "benchmark"))
    assert sum(row[-1] for row in expected) > 4
    assert_same_rows(benchmark_overlap(spark, odd_corpus), expected)


def test_question_and_answer_hit_offsets_refer_to_original_text(spark):
    # Synthetic question-answer benchmark.
    qa_rows = [("q1", "Où est la gare centrale?", "tout droit"), (None, None, "paris")]
    items = table(spark, "item_id string, question string, answer string", qa_rows)
    text = "😀😀 -- Où EST\n la   gare... Parisian? Tout_droit, dit-il. PARIS"
    row = with_benchmark_hits(
        table(spark, "text string", [[text]]), items, 3, ("question", "answer")
    ).first()
    assert [text[hit.start : hit.end] for hit in row.hits] == [
        "Où EST\n la   gare",
        "Tout_droit",
        "PARIS",
    ]
    assert [(hit.first_word, hit.words) for hit in row.hits] == [
        (1, 4),
        (6, 2),
        (10, 1),
    ]
    assert (row.n_words, row.item_ids) == (11, ["q1"])


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(1, 2), min_size=1, max_size=6)),
    st.lists(st.integers(0, 3)),
    st.integers(1, 30),
)
def test_automaton_finds_all_occurrences(patterns, prefix, repeats):
    text = [*prefix, *sum(patterns, [])] * repeats
    lengths = np.array(list(map(len, patterns)), int)
    automaton = Automaton(
        np.array(sum(patterns, []), int), sizes_to_offsets(lengths)[:-1], lengths, 3
    )
    actual = [
        pair
        for matches in automaton.matches(np.array(text, int))
        for pair in zip(*matches)
    ]
    assert sorted(actual) == sorted(
        (start + len(pattern) - 1, pattern_id)
        for pattern_id, pattern in dict(zip(automaton.numbers, patterns)).items()
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    )


def test_five_megabyte_benchmark_scans_documents_once(spark, tmp_path):
    words = (
        np.random.default_rng(0)
        .choice(generate_text(0, 5000).split(), (8200, 100))
        .tolist()
    )
    items = list(enumerate(map(" ".join, words)))
    excerpts = [" ".join(words[i * 97][i : 2 * i]).upper() for i in range(40)]
    docs = [
        (doc_id, f"{generate_text(doc_id, 9)}, {excerpt}!")
        for doc_id, excerpt in enumerate(excerpts)
    ]
    docs.append((-1, " ".join(text for _, text in items[:2000])))
    assert sum(len(text.encode()) for _, text in items) > 5_000_000
    result = benchmark_overlap(
        spark, write_corpus(tmp_path, documents=docs, benchmark=items)
    )
    assert_same_rows(result, brute_force.benchmark_overlap(docs, items))
    assert get_final_plan(result).count("ArrowEvalPython") == 1
    assert result.inputFiles() == [(tmp_path / "documents.parquet").as_uri()]


def test_rejects_benchmark_exceeding_index_size_limit(spark, odd_corpus):
    docs, items = (
        corpus_table(spark, odd_corpus, name) for name in ("documents", "benchmark")
    )
    for index_bytes in (100, 100_000):
        with pytest.raises(ValueError, match="index_bytes allows"):
            with_benchmark_hits(docs, items, index_bytes=index_bytes)


def test_drops_only_contaminated_rows(spark):
    docs = with_conflicting_columns(
        table(spark, "text string", [["a b c"], ["a b"], ["a b"], [None], [""]]),
        "hits",
        "n_words",
    )
    result = drop_contaminated(docs, table(spark, "benchmark", [(1, "B c")]))
    assert_same_rows(result.select("text"), [["a b"], ["a b"], [None], [""]])
    assert_conflicting_columns_preserved(result, "hits", "n_words")
    assert drop_contaminated(docs, table(spark, "benchmark")).count() == 5
