"""Fixtures for data directories containing the corpus tables."""

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, read_rows, write_corpus

EDGE_CASE_URLS = [
    None,
    "",
    "no-scheme.example.net/en/1",
    "://",
    "HTTP://WWW.Example.NET/en/x",
    "http://example.net/EN/x",
    "http://example.net",
    "http://example.net?next=http://b.org/fr/",
    "http://net/#/en/",
    "http://badexample.com/de/",
    "http://user@É.example.com:8080/de/",
    "http://a.org/fr/\nsecond line",
    "http://" + "a." * 3000 + "org/fr/",
]


@pytest.fixture(scope="session")
def odd_corpus(spark, small_dir, tmp_path_factory) -> str:
    """The small corpus plus synthetic edge-case rows: nulls in every column, duplicates, and a very long text."""
    docs = read_rows(small_dir, "documents")
    benchmark_items = read_rows(small_dir, "benchmark")
    long_text = f"{generate_text(1, 30_000)} {benchmark_items[0][1].upper()} {docs[3][1]} {generate_text(2, 30_000)}"
    docs += [
        (1000 + i, text, "en", "src0", 0)
        for i, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    docs += [
        docs[5],
        (6, generate_text(3, 80), None, None, None),
        (None, docs[7][1], "fr", "src1", 0),
        (-4, docs[9][1], "en", None, 0),
    ]
    pages = read_rows(small_dir, "pages")
    pages += [
        (1000 + i, url, text)
        for i, (url, text) in enumerate(zip(EDGE_CASE_URLS, EDGE_CASE_TEXTS))
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=docs,
        labels=[
            *read_rows(small_dir, "labels"),
            (1000, 1, 0),
            (1000, 1, 0),
            (1001, None, None),
            (None, 1, 1),
            (9999, 1, 1),
        ],
        benchmark=[
            *benchmark_items,
            benchmark_items[1],
            (100, None),
            (101, "?!"),
            (102, "two, words"),
            (9, "A B C"),
        ],
        pages=[*pages, pages[0], (None, *pages[1][1:])],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
