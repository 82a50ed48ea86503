"""Resolve each host's public suffix and registered domain by joining to a table of suffix rules of any length."""

from __future__ import annotations

from itertools import product
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from redeemark.operators.joins import lookup
from redeemark.sources.literals import create_literal_df

# Common second-level labels under country-code TLDs, and hosting services whose subdomains have separate owners.
COUNTRY_SECOND_LEVELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)
SHARED_HOSTS = (
    "blogspot.com",
    "github.io",
    "gitlab.io",
    "herokuapp.com",
    "netlify.app",
    "pages.dev",
    "vercel.app",
)


def default_public_suffixes(spark: SparkSession) -> DataFrame:
    """Approximate the Public Suffix List: common second-level labels under every two-letter TLD, plus shared hosts."""
    country_suffixes = (
        f"{label}.{a}{b}"
        for label, a, b in product(
            COUNTRY_SECOND_LEVELS, ascii_lowercase, ascii_lowercase
        )
    )
    return create_literal_df(
        spark, {"rule": StringType()}, zip([*country_suffixes, *SHARED_HOSTS])
    )


def with_domain_and_suffix(hosts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and public ``suffix`` of ``host`` to distinct rows, ignoring user info and port.

    The first column of ``suffixes`` holds Public Suffix List lines: a rule (``co.uk``), a wildcard (``*.ck``), an
    exception (``!www.ck``) or a comment. Exceptions take precedence, then the longest rule. If no rule matches, the
    suffix is the last label. For an IP address, the domain is the address itself.
    """
    rule = F.lower(F.regexp_extract(suffixes.columns[0], r"\A\s*([^/\s]+)", 1)).alias(
        "rule"
    )
    rules = suffixes.select(rule, F.lit(True).alias("listed")).filter("rule != ''")
    max_labels = rules.agg(F.max(F.size(F.split("rule", r"\.")))).first()[0] or 1
    hostname = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")

    def build_candidate(prefix: str, n_labels: int, n_suffix_labels: int) -> Column:
        match_info = F.struct(
            F.lit(prefix == "!").alias("is_exception"),
            F.lit(n_suffix_labels).alias("labels"),
        )
        return F.struct(
            F.concat(F.lit(prefix), _last_labels(F.lit(n_labels))).alias("rule"),
            match_info.alias("found"),
        )

    label_counts = range(1, max_labels + 1)
    candidates = [
        build_candidate(prefix, count, count + delta)
        for prefix, delta in (("", 0), ("*.", 1), ("!", -1))
        for count in label_counts
    ]
    joined = lookup(
        hosts.withColumn("name", hostname).select("*", F.inline(F.array(*candidates))),
        rules,
        ["rule"],
    )
    best_matches = joined.groupBy(*hosts.columns, "name").agg(
        F.max(F.when(F.col("listed"), F.col("found"))).alias("found")
    )
    suffix_depth = F.coalesce("found.labels", F.lit(1))
    is_ip_address = F.col("name").rlike(r"\A(\[.*\]|[\d.]+)\z")
    return best_matches.select(
        *hosts.columns,
        F.when(is_ip_address, F.col("name"))
        .otherwise(_last_labels(suffix_depth + 1))
        .alias("domain"),
        F.when(is_ip_address, "").otherwise(_last_labels(suffix_depth)).alias("suffix"),
    )


def _last_labels(count: Column) -> Column:
    return F.call_function("substring_index", F.col("name"), F.lit("."), -count)
