import pytest

import corpus_pipeline
from redeemark.llm.tables import corpus_table, materialize_stage
from redeemark.sources import workspace
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


@pytest.fixture
def planted_corpus(spark, tmp_path) -> str:
    """Write a synthetic corpus with known cases for each filtering stage.

    Every fourth document of the first 200 contains a placeholder toxic word. Each later one sets up a specific case.
    """
    texts = {
        doc_id: generate_text(doc_id, 60) + " grubby" * (doc_id % 4 == 0)
        for doc_id in range(200)
    }
    original = generate_text(1000, 3000)
    question = generate_text(1001, 12)
    texts |= {
        200: texts[0],
        201: original,
        202: original + " again",
        203: f"{generate_text(203, 30)}|{texts[1]}|{generate_text(204, 30)}",
        204: f"{generate_text(205, 30)} {question}",
        205: texts[2][:150],
        206: texts[4].removesuffix(" grubby"),
    }
    return write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(160) if doc_id != 4
        ],
        benchmark=[(1, question)],
    )


def test_each_stage_drops_expected_documents_from_previous_output(
    spark, planted_corpus
):
    docs = with_conflicting_columns(
        corpus_table(spark, planted_corpus, "documents"), "score", "fingerprint", "hits"
    )
    input_dtypes, texts, changes = (
        docs.dtypes,
        dict(docs.select("doc_id", "text").collect()),
        [],
    )
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_stage(run_stage(spark, docs, planted_corpus))
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        prev_texts, texts = texts, dict(docs.select("doc_id", "text").collect())
        changes.append(
            (
                prev_texts.keys() - texts.keys(),
                {doc_id for doc_id in texts if texts[doc_id] != prev_texts[doc_id]},
            )
        )
    assert changes == [
        (set(range(0, 201, 4)), set()),
        ({202}, set()),
        ({205}, {203}),
        ({204}, set()),
    ]
    assert texts[203] == f"{generate_text(203, 30)}||{generate_text(204, 30)}"
    assert_conflicting_columns_preserved(docs, "score", "fingerprint", "hits")
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs, planted_corpus).collect()
    } == texts.keys()


def test_packs_edge_case_rows_once_and_deletes_intermediate_output(
    spark, odd_corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    chunks = corpus_pipeline.run(spark, odd_corpus).collect()
    assert len(list(tmp_path.glob("*/*"))) == 1
    blank_doc_chunks = [
        (chunk.doc_id, chunk.length)
        for chunk in chunks
        if chunk.doc_id in (1000, 1001, 1002)
    ]
    assert blank_doc_chunks == [(1000, 1)]
    assert len({chunk[:4] for chunk in chunks}) == len(chunks) > 150


def test_empty_corpus_returns_no_chunks(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
