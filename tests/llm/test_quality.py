import duckdb
import numpy as np

from redeemark.llm.jobs import document_quality
from redeemark.llm.quality import (
    QUANTILE_PROBABILITIES,
    SIGNALS,
    QualitySettings,
    drop_low_quality,
    evaluate_quality,
)
from redeemark.statements import statement
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)

COLUMNS = "doc_id long, text string, lang string, source string"


def test_counts_match_reference_sql(spark, odd_corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{odd_corpus}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement("document_quality_counts")).fetchall()
    rows = document_quality(spark, odd_corpus).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert {(row.base_failed, row.kept) for row in rows} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_rejects_junk_and_keeps_clean_documents(spark, medium_dir):
    is_clean = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    evaluated_rows = [
        row
        for row in document_quality(spark, medium_dir)
        .where("NOT base_failed")
        .collect()
        if row.doc_id in is_clean
    ]
    clean_kept, junk_kept = (
        [row.kept for row in evaluated_rows if is_clean[row.doc_id] == label]
        for label in (1, 0)
    )
    assert sum(clean_kept) >= 0.98 * len(clean_kept) and sum(junk_kept) <= 0.15 * len(
        junk_kept
    )


def test_outlier_bounds_are_per_source_with_language_fallback(spark):
    def make_tabular_text(seed):
        return generate_text(seed, 60).replace(" ", " | ", 20)

    docs = [(seed, generate_text(seed, 60), "en", "news") for seed in range(300)]
    docs += [(seed, make_tabular_text(seed), "en", None) for seed in range(300, 360)]
    docs += [
        (1000, make_tabular_text(0), "en", "news"),
        (1001, make_tabular_text(1), "en", "rare"),
        (1002, make_tabular_text(2), None, "rare"),
    ]
    docs += [
        (1003, generate_text(3, 60), "en", "rare"),
        (1004, generate_text(4, 60), None, "rare"),
    ]
    rejected_rows = (
        evaluate_quality(table(spark, COLUMNS, docs)).where("NOT kept").collect()
    )
    assert sorted(row.doc_id for row in rejected_rows) == [1000, 1001, 1002]
    assert all("symbols_per_word" in row.failed_signals for row in rejected_rows)


def test_verdicts_match_reference_quantile_shrinkage(spark, medium_dir):
    pdf = evaluate_quality(
        table(spark, "documents", read_rows(medium_dir, "documents"))
    ).toPandas()
    pdf = pdf[~pdf.base_failed]
    ratios = {
        name: pdf[signal.part] / pdf[signal.whole] for name, signal in SIGNALS.items()
    }

    def compute_smoothed_quantiles(values, group_key):
        smoothed = np.quantile(values, QUANTILE_PROBABILITIES, method="inverted_cdf")
        lang_mask = pdf.lang == group_key[0]
        for mask in (lang_mask, lang_mask & (pdf.source == group_key[1])):
            group_quantiles = np.quantile(
                values[mask], QUANTILE_PROBABILITIES, method="inverted_cdf"
            )
            smoothed = smoothed + (group_quantiles - smoothed) * mask.sum() ** 2 / (
                mask.sum() ** 2 + 15**2
            )
        return smoothed

    for group_key, group_pdf in pdf.groupby(["lang", "source"]):
        median_words = compute_smoothed_quantiles(pdf.n_words, group_key)[2]
        length_scale = np.sqrt(np.maximum(median_words / group_pdf.n_words, 1))
        expected_kept = True
        for name, signal in SIGNALS.items():
            low_tail, lower, _, upper, high_tail = compute_smoothed_quantiles(
                (ratios[name] + 1e-12).round(2), group_key
            )
            trials = np.minimum(group_pdf[signal.whole], group_pdf.n_words).clip(
                upper=median_words
            )
            margin = 3 * np.maximum(
                length_scale * min(upper - low_tail, high_tail - lower),
                0.5 / np.sqrt(trials),
            )
            values = ratios[name][group_pdf.index]
            expected_kept &= (values <= upper + margin) & (
                (values >= lower - margin) | (not signal.fails_when_low)
            )
        assert (group_pdf.kept == expected_kept).all()


def test_outlier_bounds_scale_with_source_variability(spark):
    def make_text(word_length):
        return " ".join(
            word.ljust(word_length, "z")
            for word in generate_text(word_length, 60).split()
        )

    docs = [(i, make_text(12), "en", "uniform") for i in range(200)]
    docs += [(200 + i, make_text(10 + i % 5), "en", "varied") for i in range(200)]
    docs += [
        (1000, make_text(13), "en", "uniform"),
        (1001, make_text(21), "en", "varied"),
        (1002, make_text(23), "en", "varied"),
    ]
    rejected_df = evaluate_quality(table(spark, COLUMNS, docs)).where("NOT kept")
    assert_same_rows(
        rejected_df.select("doc_id", "failed_signals"),
        [(1000, ["word_length"]), (1002, ["word_length"])],
    )


def test_outlier_bounds_are_inclusive(spark):
    docs_df = table(
        spark,
        COLUMNS,
        [(1, "a b c d e f g h i j", "en", "a")] * 4
        + [(2, "a b c d e f g h i jj", "en", "a")],
    )
    result_df = evaluate_quality(docs_df, QualitySettings(reach=0.0))
    assert dict(result_df.select("doc_id", "kept").collect()) == {1: True, 2: False}


def test_preserves_duplicate_rows_and_extra_columns(spark):
    rows = [(1, generate_text(1, 10), "en", "a")] * 3 + [
        (2, generate_text(2, 9), "de", "b"),
        (3, None, None, None),
    ]
    docs_df = with_conflicting_columns(
        table(spark, COLUMNS, rows), "kept", "n_words", "quantiles"
    )
    result_df = drop_low_quality(docs_df)
    assert result_df.columns == docs_df.columns and [
        row.doc_id for row in result_df.collect()
    ] == [1, 1, 1]
    assert_conflicting_columns_preserved(result_df, "kept", "n_words", "quantiles")
