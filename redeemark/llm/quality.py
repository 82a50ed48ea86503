"""Quality filters with adaptive thresholds per language and source, using only built-in Spark functions.

Metrics are computed once per document. Each signal is aggregated per language and source into a mergeable KLL quantile
sketch (Karnin, Lang and Liberty, 2016). Tukey-style fences are derived from its quartiles, with a width set by its
tails and the group's median length, so no signal needs a hard-coded cutoff. The fences are joined back, and a document
fails if any signal falls outside them. Unlike a fixed quantile cutoff, this rejects nothing from a clean source.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemark.llm.batches import text_or_empty
from redeemark.llm.tables import carried, materialize_stage
from redeemark.operators.joins import lookup

GROUP_KEYS = ["lang", "source"]
WINDOW_WORDS = 5

# Quantiles read from each sketch: the lower tail, the three quartiles and the upper tail.
QUANTILE_PROBABILITIES = [0.1, 0.25, 0.5, 0.75, 0.9]

_WORD = r"[^\x20\x09-\x0D]+"
_SKETCH_SIZE = 2048
_COUNT_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_capitals", "n_non_letters"),
    *("n_lines", "n_dup_lines", "n_repeat_words", "n_doubled_words"),
)
_RESULT_COLUMNS = ("base_failed", "failed_signals", "kept")


class QualitySignal(NamedTuple):
    """A ratio of two count columns that fails when too high, and optionally when too low."""

    part: str
    whole: str
    fails_when_low: bool = False

    def value(self) -> Column:
        """Return the ratio, or 0 for a text with no words."""
        return F.col(self.part) / F.greatest(self.whole, F.lit(1))


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", fails_when_low=True),
    "symbols_per_word": QualitySignal("n_symbols", "n_words"),
    "capital_share": QualitySignal("n_capitals", "word_chars"),
    "non_letter_share": QualitySignal("n_non_letters", "word_chars"),
    "repeated_line_share": QualitySignal("n_dup_lines", "n_lines"),
    "doubled_word_share": QualitySignal("n_doubled_words", "n_words"),
}


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the two base rules and the outlier fences.

    Each fence is ``reach`` times the spread beyond a quartile. A source's quantiles are shrunk toward its language's,
    which are in turn shrunk toward the corpus's. A group's own quantiles have weight 0.5 at ``half_trusted_documents``
    documents, and close to 1 at four times as many.
    """

    least_words: int = 10
    most_repeat_percent: int = 20
    reach: float = 3.0
    half_trusted_documents: int = 15

    def base_failed(self) -> Column:
        """Return whether a text is too short or too repetitive to be evaluated on its signals."""
        is_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > self.most_repeat_percent * F.col("n_words")
        return (F.col("n_words") < self.least_words) | is_repetitive


def evaluate_quality(
    docs: DataFrame,
    settings: QualitySettings = QualitySettings(),
    keep_text: bool = False,
) -> DataFrame:
    """Add counts over the full ``text``, plus ``base_failed``, ``failed_signals`` and ``kept``, to every row.

    Null and empty texts have counts of 0 and fail the base rule. A null ``lang`` or ``source`` forms its own group,
    duplicate rows are each counted, and a value exactly on a fence passes. Empty input gives empty output. A very long
    text is held in one row with all its words, using about ten times its size. Existing output columns are overwritten.
    The text is only materialized, shuffled and returned with the counts if ``keep_text`` is set.
    """
    excluded = (
        (*_COUNT_COLUMNS, *_RESULT_COLUMNS)
        if keep_text
        else (*_COUNT_COLUMNS, *_RESULT_COLUMNS, "text")
    )
    metrics = materialize_stage(
        docs.select(
            carried(docs, *excluded),
            *GROUP_KEYS,
            F.inline(_text_counts(text_or_empty("text"))),
        )
    )
    sketches = materialize_stage(
        signal_sketches(metrics.filter(~settings.base_failed()))
    )
    joined = lookup(
        metrics, group_quantiles(sketches, settings.half_trusted_documents), GROUP_KEYS
    )

    failed_signals = [
        F.when(_is_outlier(name, settings.reach), name) for name in SIGNALS
    ]
    evaluated = joined.withColumns(
        {
            "base_failed": settings.base_failed(),
            "failed_signals": F.array_compact(F.array(*failed_signals)),
        }
    )
    passed = ~F.col("base_failed") & (F.size("failed_signals") == 0)
    return evaluated.withColumn("kept", passed).select(
        "carried.*", *_COUNT_COLUMNS, *_RESULT_COLUMNS
    )


def drop_low_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged."""
    return (
        evaluate_quality(docs.select("text", *GROUP_KEYS, carried(docs)), settings)
        .filter("kept")
        .select("carried.*")
    )


def signal_sketches(metrics: DataFrame) -> DataFrame:
    """Count ``documents`` and build sketches of the word count and each signal, per language and source."""
    values = {
        "n_words": F.col("n_words"),
        **{name: F.round(signal.value(), 2) for name, signal in SIGNALS.items()},
    }
    sketches = [
        F.kll_sketch_agg_double(value.cast("double"), _SKETCH_SIZE).alias(name)
        for name, value in values.items()
    ]
    return metrics.groupBy(*GROUP_KEYS).agg(F.count("*").alias("documents"), *sketches)


def group_quantiles(sketches: DataFrame, half_weight_count: int) -> DataFrame:
    """Compute smoothed ``quantiles`` per language and source. Sketches from several batches may be passed together."""
    names = ["n_words", *SIGNALS]

    def merge_sketches(*keys: str | Column) -> DataFrame:
        merged = sketches.groupBy(*keys).agg(
            F.sum("documents").alias("documents"),
            *(F.kll_merge_agg_double(name, _SKETCH_SIZE).alias(name) for name in names),
        )
        quantiles = [
            F.kll_sketch_get_quantile_double(name, F.lit(QUANTILE_PROBABILITIES)).alias(
                name
            )
            for name in names
        ]
        return merged.withColumn("quantiles", F.struct(*quantiles))

    def shrink_toward(prior: Column) -> Column:
        weight = 1 / (1 + (half_weight_count / F.col("documents")) ** 2)

        def interpolate(group_value: Column, prior_value: Column) -> Column:
            return prior_value + weight * (group_value - prior_value)

        return F.struct(
            *(
                F.zip_with(F.col("quantiles")[name], prior[name], interpolate).alias(
                    name
                )
                for name in names
            )
        )

    languages = merge_sketches("lang").withColumn(
        "of_corpus", merge_sketches(F.lit("corpus")).select("quantiles").scalar()
    )
    by_language = languages.select(
        "lang", shrink_toward(F.col("of_corpus")).alias("of_language")
    )
    by_source = lookup(merge_sketches(*GROUP_KEYS), by_language, ["lang"])
    return by_source.select(
        *GROUP_KEYS, shrink_toward(F.col("of_language")).alias("quantiles")
    )


def _is_outlier(name: str, fence_multiplier: float) -> Column:
    signal = SIGNALS[name]
    median_words = F.col("quantiles.n_words")[QUANTILE_PROBABILITIES.index(0.5)]
    low_tail, q1, _, q3, high_tail = (
        F.col("quantiles")[name][i] for i in range(len(QUANTILE_PROBABILITIES))
    )
    # Outliers inflate the tail they fall in, so use the smaller of the two quartile-to-opposite-tail ranges.
    spread = F.least(q3 - low_tail, high_tail - q1)
    # Ratios over few words have higher variance, so widen the fences for texts shorter than the group median.
    length_factor = F.sqrt(
        F.greatest(median_words / F.greatest("n_words", F.lit(1)), F.lit(1.0))
    )
    # Even a homogeneous group has sampling noise, so floor the spread at the maximum standard error of a proportion.
    max_std_error = 0.5 / F.sqrt(
        F.greatest(F.least(signal.whole, "n_words", median_words), F.lit(1))
    )
    margin = fence_multiplier * F.greatest(length_factor * spread, max_std_error)
    too_high = signal.value() > q3 + margin
    return (
        too_high | (signal.value() < q1 - margin) if signal.fails_when_low else too_high
    )


def _text_counts(text: Column) -> Column:
    """Return all counts for a text as an array containing a single struct."""
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != ""
    )

    def compute_counts(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            F.regexp_count(text, F.lit(r"\p{Lu}")),
            F.regexp_count(text, F.lit(r"[^a-z\x20\x09-\x0D\p{L}\p{M}]")),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_window_words(words),
            F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1))),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(_COUNT_COLUMNS, values)
            )
        )

    return F.zip_with(
        F.array(F.regexp_extract_all(text, F.lit(_WORD), 0)),
        F.array(lines),
        compute_counts,
    )


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Candidates are found by hash, then verified by exact comparison."""

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    candidates = _filter_duplicates_by_key(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda start: F.xxhash64(*get_ngram(start)),
    )
    duplicates = _filter_duplicates_by_key(
        candidates, lambda start: F.concat_ws(" ", *get_ngram(start))
    )
    return F.when(
        F.size(words) > WINDOW_WORDS,
        _let(F.sort_array(duplicates), count_covered_words),
    ).otherwise(0)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the array elements whose key occurs more than once."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def matches_neighbor(entry: Column, i: Column) -> Column:
            return (entry["key"] == F.get(sorted_entries, i - 1)["key"]) | (
                entry["key"] == F.get(sorted_entries, i + 1)["key"]
            )

        return F.filter(sorted_entries, matches_neighbor)["value"]

    def find_duplicates(items: Column, keys: Column) -> Column:
        entries = F.zip_with(
            keys,
            items,
            lambda item_key, item: F.struct(item_key.alias("key"), item.alias("value")),
        )
        all_distinct = F.size(F.array_distinct(keys)) == F.size(keys)
        return F.when(all_distinct, F.array()).otherwise(
            _let(F.sort_array(entries), keep_duplicates)
        )

    return _let(
        values,
        lambda items: _let(
            F.transform(items, key), lambda keys: find_duplicates(items, keys)
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it for every array element."""
    return F.transform(F.array(value), body)[0]
