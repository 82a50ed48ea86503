"""Tests for the toxicity classifier. All abusive terms and group names are fictional."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from redeemark.llm.factorization import (
    FactorizationMachine,
    FactorizationMachineSettings,
)
from redeemark.llm.jobs import document_toxicity
from redeemark.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
    extract_hashed_features,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)

COLUMNS = "doc_id long, text string, toxic int"


def make_labelled_docs(spark, phrases, doc_ids):
    """Build random documents, each ending in one of the phrases and taking that phrase's label."""
    rows = [(doc_id, *phrases[doc_id % len(phrases)]) for doc_id in doc_ids]
    return table(
        spark,
        COLUMNS,
        [
            (doc_id, f"{generate_text(doc_id, 40, 'abcde')} {phrase}", toxic)
            for doc_id, phrase, toxic in rows
        ],
    )


def compute_accuracy(spark, phrases, settings):
    train_df = make_labelled_docs(spark, phrases, range(1200))
    test_df = make_labelled_docs(spark, phrases, range(2000, 2200))
    return (
        score_toxicity(test_df, fit_toxicity_model(train_df, train_df, settings))
        .filter("predicted = toxic")
        .count()
        / 200
    )


def test_classifies_held_out_documents(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "toxic"))
    rows = [
        row
        for row in document_toxicity(spark, medium_dir).filter("held_out").collect()
        if row.doc_id in labels
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    toxic_preds, clean_preds = (
        [row.predicted for row in rows if labels[row.doc_id] == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.5 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.03 * len(clean_preds)


def test_learns_pairwise_interactions_that_a_linear_model_cannot(spark):
    phrases = [
        ("grubby zorks", 1),
        ("grubby dishes", 0),
        ("scrub zorks", 0),
        ("scrub dishes", 1),
    ]
    assert compute_accuracy(spark, phrases, ToxicitySettings()) >= 0.97
    assert (
        compute_accuracy(
            spark,
            phrases,
            ToxicitySettings(machine=FactorizationMachineSettings(rank=0)),
        )
        < 0.8
    )


def test_learns_interactions_for_twenty_word_sets_embedded_in_documents(
    spark, medium_dir
):
    rng, rows = random.Random(0), []
    word_sets = [
        ["".join(rng.choices("bcdfgkmpvz", k=7)) for _ in range(4)] for _ in range(20)
    ]
    for doc_id, (text,) in enumerate(read_rows(medium_dir, "documents", "text") * 5):
        words = rng.choice(word_sets)
        insult_idx = rng.randrange(2)
        group_idx = rng.randrange(2)
        rows.append(
            (
                doc_id,
                f"{words[insult_idx]} {text} {words[2 + group_idx]}",
                int(insult_idx == group_idx),
            )
        )
    train_df, test_df = (
        table(spark, COLUMNS, [row for row in rows if (row[0] % 5 > 0) == is_train])
        for is_train in (1, 0)
    )
    correct_df = score_toxicity(test_df, fit_toxicity_model(train_df, train_df)).filter(
        "predicted = toxic"
    )
    assert correct_df.count() >= 0.9 * len(rows) / 5


def test_scores_match_naive_pairwise_sum_over_words_and_stems(spark):
    texts = ["Grubby, grubby zorks!", "grub GRUBBIER été", "a", ""]
    (features,) = extract_hashed_features(pa.array(texts, pa.binary()))
    tokenized = [
        text.lower().replace(",", "").replace("!", "").split() for text in texts
    ]
    terms = [
        {word[:size] for word in words for size in (4, 6, 99)} for words in tokenized
    ]
    assert [len(set(a) & set(b)) for a in features for b in features] == [
        len(a & b) for a in terms for b in terms
    ]

    feature_ids = np.unique(np.concatenate(features))
    rng = np.random.default_rng(0)
    weights, *factors = np.pad(
        rng.normal(0, 0.4, (4, len(feature_ids))), ((0, 0), (0, 1))
    )
    model = FactorizationMachine(-1.0, feature_ids, weights, np.array(factors))
    expected = {}
    for text, indices in zip(texts, map(feature_ids.searchsorted, features)):
        interaction_sum = sum(
            model.factors[:, a] @ model.factors[:, b]
            for a, b in combinations(indices, 2)
        )
        expected[text] = 1 / (1 + np.exp(1 - weights[indices].sum() - interaction_sum))
    scored_df = score_toxicity(table(spark, "text string", zip(texts)), model)
    assert dict(scored_df.select("text", "score").collect()) == pytest.approx(expected)


def test_conflicting_labels_resolve_to_toxic(spark):
    docs_df = make_labelled_docs(spark, [("grubby", 1), ("nice", 0)], range(60))
    labels_df = docs_df.union(docs_df.selectExpr("doc_id", "text", "0"))
    assert (
        score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df))
        .filter("predicted = toxic")
        .count()
        == 60
    )


def test_detects_single_toxic_word_at_end_of_long_text(spark):
    train_df = make_labelled_docs(
        spark, [("Grubby!", 1), ("nice", 0), ("", 0), ("", 0)], range(600)
    )
    model = fit_toxicity_model(train_df, train_df, ToxicitySettings(rows_per_class=200))
    long_text = generate_text(0, 40_000, "fghij")
    docs_df = with_conflicting_columns(
        table(
            spark, "text string", zip([f"{long_text} GRUBBY", long_text, None, "", ""])
        ),
        "score",
    )
    clean_df = drop_toxic(docs_df, model)
    assert sorted(len(row.text or "") for row in clean_df.collect()) == [
        0,
        0,
        0,
        len(long_text),
    ]
    assert_conflicting_columns_preserved(clean_df, "score")


def test_negative_downsampling_preserves_base_rate(spark):
    docs_df = table(
        spark,
        COLUMNS,
        [(doc_id, "?" * doc_id, int(doc_id % 10 == 0)) for doc_id in range(1000)],
    )
    model = fit_toxicity_model(docs_df, docs_df, ToxicitySettings(rows_per_class=100))
    assert score_toxicity(docs_df, model).first().score == pytest.approx(0.1, abs=0.02)


def test_model_trained_on_single_class_rejects_nothing(spark):
    docs_df = make_labelled_docs(spark, [("grubby", 1), ("nice", None)], range(10))
    assert {
        (row.score, row.predicted)
        for row in score_toxicity(
            docs_df, fit_toxicity_model(docs_df, docs_df)
        ).collect()
    } == {(0.0, 0)}
