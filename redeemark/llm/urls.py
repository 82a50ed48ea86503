"""Classify URLs by explicit rules, falling back to host reputation. Uses only built-in Spark functions.

Reputation is a hierarchical empirical Bayes estimate. A host's bad-page rate has a beta prior centred on the rest of
its registered domain, whose rate is shrunk towards the rest of its public suffix, and that towards the global rate.
Each level's prior strength is estimated from the variance between siblings. A host is blocked only if its posterior
lower bound exceeds the threshold, so one bad page doesn't block a host, while an unseen host on a consistently bad
domain is blocked from the start.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemark.llm.batches import text_or_empty
from redeemark.llm.domains import default_public_suffixes, with_domain_and_suffix
from redeemark.llm.quality import evaluate_quality
from redeemark.llm.tables import carried, materialize_stage
from redeemark.operators.joins import lookup, stack

ALLOW, BLOCK = "allow", "block"

# Prior strengths as page pseudo-counts: the minimum, the default when there are no siblings, and the maximum.
_WEAKEST_PRIOR = 4.0
_DEFAULT_PRIOR = 20.0
_STRONGEST_PRIOR = 200.0

# Minimum good-page shape parameter required by the quantile approximation. Clamping to it only lowers the bound.
_MIN_BETA_SHAPE = 0.25

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound")


@dataclass(frozen=True)
class ReputationSettings:
    """A host is blocked if its bad-page rate exceeds ``most_bad_rate`` with the given ``confidence``."""

    most_bad_rate: float = 0.4
    confidence: float = 0.95


def url_host(column: str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(F.regexp_extract(text_or_empty(column), _HOST_AND_PATH, 1))


def url_path(column: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return F.regexp_extract(text_or_empty(column), _HOST_AND_PATH, 2)


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    labelled_pages: DataFrame,
    settings: ReputationSettings = ReputationSettings(),
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule``, ``verdict`` and host reputation for each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains by path prefix.
    The longest rule takes precedence, with ties broken by the longer host, then by block over allow. A null path is
    treated as empty, and rules with a null host or verdict are ignored. Host matching is case-insensitive. See
    :func:`host_reputation` for ``labelled_pages`` and ``suffixes``.

    URLs that are null or lack ``://`` get an empty host and path, and share one reputation. Duplicate rows get the same
    verdict, empty input gives empty output, and existing columns with the same names as the results are overwritten.
    """
    parsed = pages.select(
        carried(pages, *_RESULT_COLUMNS),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    rules = rules.dropna(subset=["host", "verdict"])
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    max_host_labels, max_path_length = rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.max(F.length("path"))
    ).first()
    # Truncate paths to the longest rule path, so URLs with the same host and prefix are evaluated once.
    parsed = parsed.withColumn("stem", F.substring("path", 1, max_path_length or 0))
    prefixes = materialize_stage(parsed.select("host", "stem").distinct())
    with_reputation = lookup(
        prefixes,
        host_reputation(prefixes, labelled_pages, settings, suffixes),
        ["host"],
    )
    # Materialize so the join below has a plain shuffle on both sides, which lets Spark split partitions skewed by host.
    prefix_results = materialize_stage(
        lookup(
            with_reputation,
            _match_best_rules(prefixes, rules, max_host_labels or 1),
            ["host", "stem"],
        )
    )
    joined = lookup(parsed, prefix_results, ["host", "stem"])

    reputation_verdict = F.when(
        F.col("bad_rate_bound") > settings.most_bad_rate, BLOCK
    ).otherwise(ALLOW)
    verdict_columns = {
        "rule": F.concat("best.host", "best.path"),
        "verdict": F.coalesce("best.verdict", reputation_verdict),
    }
    return joined.withColumns(verdict_columns).select("carried.*", *_RESULT_COLUMNS)


def host_reputation(
    hosts: DataFrame,
    labelled_pages: DataFrame,
    settings: ReputationSettings = ReputationSettings(),
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """Return the posterior mean ``bad_rate`` and lower bound ``bad_rate_bound`` for each listed or labelled ``host``.

    ``labelled_pages`` has a ``url`` and a boolean ``bad`` column, where null means unlabelled. The bound is a quantile
    of the beta posterior; with no labels at all, it is below any reasonable threshold. ``suffixes`` holds lines of the
    Public Suffix List and defaults to the common suffixes.
    """
    host_outcomes = stack(
        [
            labelled_pages.select(url_host("url").alias("host"), "bad"),
            hosts.select("host"),
        ]
    )
    counts = host_outcomes.groupBy("host").agg(
        F.count("bad").alias("host_pages"), F.count_if("bad").alias("host_bad")
    )
    counts = materialize_stage(
        with_domain_and_suffix(
            counts,
            (
                default_public_suffixes(hosts.sparkSession)
                if suffixes is None
                else suffixes
            ),
        )
    )
    total_pages, total_bad = (
        total or 0
        for total in counts.agg(F.sum("host_pages"), F.sum("host_bad")).first()
    )

    level_counts = counts.withColumns(
        {
            "all_pages": F.lit(total_pages),
            "all_bad": F.lit(total_bad),
            "host_hosts": F.lit(1),
        }
    )
    for level in ("domain", "suffix"):
        aggregates = [F.sum("host_pages"), F.sum("host_bad"), F.count("*")]
        totals = (
            counts.groupBy(level)
            .agg(*aggregates)
            .toDF(level, f"{level}_pages", f"{level}_bad", f"{level}_hosts")
        )
        level_counts = lookup(level_counts, totals, [level])
    prior_strengths = _prior_strengths(level_counts)

    # Exclude each child's own counts from its prior to avoid double counting pages.
    rate = F.lit((total_bad + 0.5) / (total_pages + 2))
    for level, child in (("suffix", "domain"), ("domain", "host"), ("host", None)):
        bad_count, page_count = (
            F.col(f"{level}_{name}") - (F.col(f"{child}_{name}") if child else 0)
            for name in ("bad", "pages")
        )
        rate = (bad_count + prior_strengths[level] * rate) / (
            page_count + prior_strengths[level]
        )
    mean = F.col("bad_rate")
    concentration = F.col("host_pages") + prior_strengths["host"]
    lower_bound = beta_lower_bound(
        mean * concentration, (1 - mean) * concentration, settings.confidence
    ).alias("bad_rate_bound")
    return level_counts.withColumn("bad_rate", rate).select(
        "host", "domain", "suffix", "bad_rate", lower_bound
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the ``1 - confidence`` quantile of a beta distribution with shapes ``alpha`` and ``beta``.

    Uses the cube-root approximation of Paulson (1942). Unlike a normal approximation, it captures the posterior's skew
    when a host has few pages or nearly all are bad, where the host would otherwise be blocked too early.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("The confidence must be at least 0.5 and below 1.")
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(_MIN_BETA_SHAPE))
    alpha_variance = 1 / (9 * alpha)
    beta_variance = 1 / (9 * beta)
    alpha_mean = 1 - alpha_variance
    beta_mean = 1 - beta_variance
    margin = alpha_mean**2 - z**2 * alpha_variance
    root = margin / (
        alpha_mean * beta_mean
        + z * F.sqrt(alpha_variance * beta_mean**2 + beta_variance * margin)
    )
    return F.when(
        alpha_mean > z * F.sqrt(alpha_variance), 1 - beta / (alpha * root**3 + beta)
    ).otherwise(0.0)


def quality_outcomes(pages: DataFrame) -> DataFrame:
    """Derive labels for an unlabelled crawl: a page is bad if the text in its ``html`` fails the quality rules.

    Pages are compared with all others in their declared language, so a host can't set its own baseline. Pages with
    null ``html`` get no label.
    """
    boilerplate_pattern = r"(?is)<(script|style|title|nav|footer|aside)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^>]*>?"
    text = F.regexp_replace(
        F.regexp_replace("html", boilerplate_pattern, "\n"), r"&#?\w+;", "&"
    )
    lang = F.lower(
        F.regexp_extract("html", r"""(?i)<html\b[^>]*?\slang=["']?([a-z]+)""", 1)
    )
    texts = pages.filter(F.col("html").isNotNull()).select(
        "url", text.alias("text"), lang.alias("lang")
    )
    return evaluate_quality(texts.withColumn("source", F.lit("web"))).select(
        "url", (~F.col("kept")).alias("bad")
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _prior_strengths(level_counts: DataFrame) -> dict[str, float]:
    """Estimate each level's beta-binomial prior strength from its overdispersion, using the method of moments."""
    correlations = []
    for level, parent in (("host", "domain"), ("domain", "suffix"), ("suffix", "all")):
        page_count, rate = F.col(f"{level}_pages"), F.try_divide(
            f"{parent}_bad", f"{parent}_pages"
        )
        chi_square = F.try_divide(
            (F.col(f"{level}_bad") - page_count * rate) ** 2,
            page_count * rate * (1 - rate),
        )
        dof = F.when(
            chi_square.isNotNull(), 1 - F.try_divide(page_count, f"{parent}_pages")
        )
        # There is one row per host, so divide by the host count to count each domain or suffix once.
        excess, scale = (
            F.sum(term / F.col(f"{level}_hosts"))
            for term in (chi_square - dof, (page_count - 1) * dof)
        )
        correlations.append(F.try_divide(excess, scale).alias(level))

    def to_prior_strength(correlation: float | None) -> float:
        if correlation is None:
            return _DEFAULT_PRIOR
        return max(1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1, _WEAKEST_PRIOR)

    return {
        level: to_prior_strength(value)
        for level, value in level_counts.agg(*correlations).first().asDict().items()
    }


def _match_best_rules(
    prefixes: DataFrame, rules: DataFrame, max_host_labels: int
) -> DataFrame:
    """Return the ``best`` rule per matched ``host`` and ``stem``. Rule hosts have at most ``max_host_labels`` labels.

    Each path prefix is truncated to every rule path length for its host or a parent domain, then equi-joined to the
    rules. The work per prefix thus doesn't grow with the number of rules, and a host's rules are never collected.
    """
    precedence = [
        F.length(F.concat("host", "path")).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
    ]
    unique_rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    unique_rules = unique_rules.select(
        "host", "path", F.struct(*precedence, "host", "path")
    ).toDF("parent", "cut", "rule")
    path_lengths = rules.select(
        F.col("host").alias("parent"), F.length("path").alias("length")
    ).distinct()
    parents = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -count)
                for count in range(1, max_host_labels + 1)
            )
        )
    )
    candidates = lookup(
        prefixes.withColumn("parent", F.explode(parents)),
        path_lengths,
        ["parent"],
        "inner",
    )
    truncated = candidates.filter(F.col("length") <= F.length("stem")).withColumn(
        "cut", F.left("stem", "length")
    )
    return (
        lookup(truncated, unique_rules, ["cut", "parent"], "inner")
        .groupBy("host", "stem")
        .agg(F.max("rule").alias("best"))
    )
