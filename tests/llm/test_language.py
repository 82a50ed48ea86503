import math
from collections import Counter

import numpy as np
import pytest

from redeemark.llm.jobs import document_languages
from redeemark.llm.language import (
    LanguageModel,
    NGrams,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)

COLUMNS = "text string, lang string"


def predictions(spark, model, texts):
    rows = identify_languages(table(spark, "text string", zip(texts)), model).collect()
    return [
        next((row.lang_pred, row.score) for row in rows if row.text == text)
        for text in texts
    ]


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    held_out = document_languages(spark, medium_dir).filter("held_out").collect()
    assert 200 < len(held_out) < 300
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )


def test_scores_match_reference_naive_bayes_posteriors(spark):
    def count_ngrams(text):
        padded = [f" {word} " for word in text.split()]
        ngrams = (
            word[i : i + n]
            for word in padded
            for n in (1, 2, 3, 4)
            for i in range(len(word) - n + 1)
        )
        return Counter(ngram for ngram in ngrams if ngram != " ")

    training = [("abab ba", "x"), ("ab", "x"), ("bab cab é", "y")]
    joint_probs = []
    for counts, prior in (
        (count_ngrams("abab ba ab"), 2 / 3),
        (count_ngrams("bab cab é"), 1 / 3),
    ):
        total = counts.total() + 0.5 * 2**18
        joint_probs.append(
            prior
            * math.prod(
                ((counts[ngram] + 0.5) / total) ** n
                for ngram, n in count_ngrams("ab ca").items()
            )
        )
    model = fit_language_model(table(spark, COLUMNS, training), smoothing=0.5)
    assert predictions(spark, model, ["AB, ca!"]) == [
        ("x", pytest.approx(joint_probs[0] / sum(joint_probs), rel=1e-4))
    ]


def test_scores_for_many_languages_match_reference_ngram_sum(spark):
    ngrams = NGrams(bits=12)
    languages = tuple(f"l{i:03}" for i in range(176))
    weights = (
        np.random.default_rng(0)
        .normal(-8, 0.002, (len(languages), ngrams.buckets))
        .astype(np.float32)
    )
    texts = [
        *(generate_text(seed, 1 + 9 * seed) for seed in range(20)),
        generate_text(20, 25_000),
    ]
    expected = []
    for text in texts:
        buckets = ngrams.hashed(
            np.array(
                [0 if char == " " else ord(char) for char in f" {text} "], np.uint32
            )
        )
        log_joint = np.array(
            [
                row[buckets[buckets < ngrams.buckets]].sum(dtype=np.float64)
                for row in weights
            ]
        )
        expected.append(
            (
                languages[log_joint.argmax()],
                pytest.approx(1 / np.exp(log_joint - log_joint.max()).sum()),
            )
        )
    assert (
        predictions(
            spark,
            LanguageModel(ngrams, languages, np.zeros(len(languages)), weights),
            texts,
        )
        == expected
    )


def test_handles_edge_cases_and_scores_long_text_without_truncation(spark):
    training = [
        (generate_text(1, 200, "abc"), "x"),
        (generate_text(2, 200, "中文字"), "y"),
        (None, "z"),
        ("123", "z"),
        ("abc", None),
    ]
    model = fit_language_model(table(spark, COLUMNS, training))
    assert model.languages == ("x", "y")
    long_mixed_text = (
        generate_text(3, 30_000, "abc") + " " + generate_text(4, 60_000, "中文字")
    )
    assert predictions(spark, model, [None, "", "12 + 3 😀", long_mixed_text]) == [
        ("und", 0.0)
    ] * 3 + [("y", 1.0)]


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_model = fit_language_model(
        table(spark, COLUMNS, [("same", "b"), ("same", "a")])
    )
    assert predictions(spark, tied_model, ["same"]) == [("a", 0.5)]
    assert predictions(spark, fit_language_model(table(spark, COLUMNS)), ["same"]) == [
        ("und", 0.0)
    ]


def test_preserves_extra_columns(spark):
    docs = with_conflicting_columns(
        table(spark, COLUMNS, [("abc", "x")]), "score", "cell", "count"
    )
    result = identify_languages(docs, fit_language_model(docs))
    assert_conflicting_columns_preserved(result, "cell", "count")
    assert result.first().score == 1.0


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="at most 2 languages"):
        fit_language_model(table(spark, COLUMNS, zip("abc", "xyz")), NGrams(bits=25))
