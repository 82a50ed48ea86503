import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from redeemark.llm.jobs import url_verdicts
from redeemark.llm.urls import (
    beta_lower_bound,
    host_reputation,
    evaluate_urls,
    quality_outcomes,
)
from redeemark.statements import statement
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)

RULES = "host string, path string, verdict string"
OUTCOMES = "url string, bad boolean"


def make_labelled_pages(spark, counts):
    """Build synthetic page labels from a mapping of host to (bad page count, total page count)."""
    rows = [
        (f"http://{host}/{page}", page < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for page in range(n_pages)
    ]
    return table(spark, OUTCOMES, [*rows, ("http://unlabelled.test/", None)])


def beta_quantile(alpha, beta, probability=0.05):
    return np.quantile(np.random.default_rng(0).beta(alpha, beta, 400_000), probability)


def test_rules_match_reference_sql(spark, odd_corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{odd_corpus}/pages.parquet").create_view("pages")
        expected = connection.sql(statement("url_rule_matches")).fetchall()
    verdicts_df = url_verdicts(spark, odd_corpus)
    assert_same_rows(
        verdicts_df.select(
            "page_id", "host", "path", "rule", F.expr("if(rule IS NULL, NULL, verdict)")
        ),
        expected,
    )
    assert {row.verdict for row in verdicts_df.collect()} == {"allow", "block"}


def test_host_reputation_uses_domain_and_suffix_priors(spark):
    counts = {
        f"h{host}.good{domain}.com": (host % 2, 20)
        for domain in range(6)
        for host in range(4)
    }
    counts |= {f"h{host}.farm.com": (18, 20) for host in range(4)}
    counts |= {f"www.junk{domain}.test": (19, 20) for domain in range(8)}
    counts |= {"unlucky.good0.com": (1, 1), "hacked.good1.com": (190, 200)}
    expected = {
        "unlucky.good0.com": "allow",
        "new.good2.com": "allow",
        "new.unseen.com": "allow",
        "hacked.good1.com": "block",
        "new.farm.com": "block",
        "new.unseen.test": "block",
    }
    pages_df = table(spark, "url string", [[f"https://{host}/"] for host in expected])
    verdicts_df = evaluate_urls(
        pages_df, table(spark, RULES), make_labelled_pages(spark, counts)
    )
    assert dict(verdicts_df.select("host", "verdict").collect()) == expected


def test_single_host_reputation_matches_manual_calculation(spark):
    reputation_df = host_reputation(
        table(spark, "host string"), make_labelled_pages(spark, {"a.b.com": (6, 8)})
    )
    actual = reputation_df.filter("suffix = 'com'").first()
    mean = (6 + 20 * 6.5 / 10) / 28
    assert actual.bad_rate == pytest.approx(mean)
    assert actual.bad_rate_bound == pytest.approx(
        beta_quantile(28 * mean, 28 * (1 - mean)), abs=0.001
    )


def test_lower_bound_approximates_quantile_of_skewed_posteriors(spark):
    shapes = [
        (alpha, beta)
        for alpha in (0.01, 0.5, 2.0, 4.5, 300.0)
        for beta in (0.3, 2.0, 4.0, 900.0)
        if alpha + beta >= 4
    ]
    bound_col = beta_lower_bound(F.col("bad"), F.col("good"), 0.95)
    for alpha, beta, actual in (
        table(spark, "bad double, good double", shapes).select("*", bound_col).collect()
    ):
        assert actual == pytest.approx(beta_quantile(alpha, beta), abs=0.015)
    (extreme_skew_bound,) = (
        spark.range(1).select(beta_lower_bound(F.lit(8.0), F.lit(0.001), 0.95)).first()
    )
    assert 0.8 < extreme_skew_bound < beta_quantile(8.0, 0.001)


def test_extracts_registered_domains(spark):
    expected = [
        ("www.shop.co.uk", "shop.co.uk", "co.uk"),
        ("me@a.b.example.org.:80", "example.org", "org"),
        ("192.0.2.1:8080", "192.0.2.1", ""),
        ("www.bank.com.tr", "bank.com.tr", "com.tr"),
        ("me.github.io", "me.github.io", "github.io"),
        ("localhost", "localhost", "localhost"),
        ("", "", ""),
    ]
    reputation_df = host_reputation(
        table(spark, "host string", expected), table(spark, OUTCOMES)
    )
    assert_same_rows(reputation_df.select("host", "domain", "suffix"), expected)


def test_public_suffix_list_supports_wildcards_and_exceptions(spark):
    suffixes_df = table(
        spark,
        "value string",
        zip(["// a comment", "", None, "*.ck", "!www.ck", "K12.ma.us now", "ma.us"]),
    )
    expected = [
        ("a.shop.co.ck", "shop.co.ck", "co.ck"),
        ("a.www.ck", "www.ck", "ck"),
        ("a.b.k12.ma.us", "b.k12.ma.us", "k12.ma.us"),
        ("shop.co.uk", "co.uk", "uk"),
    ]
    reputation_df = host_reputation(
        table(spark, "host string", expected),
        table(spark, OUTCOMES),
        suffixes=suffixes_df,
    )
    assert_same_rows(reputation_df.select("host", "domain", "suffix"), expected)


def test_three_level_shrinkage_matches_reference(spark):
    rng = np.random.default_rng(0)
    rates = {
        f"d{domain}.s{suffix}": rng.beta(1 + 3 * suffix, 6)
        for domain in range(5)
        for suffix in range(3)
    }
    sizes = {
        f"h{host}.{domain}": int(rng.integers(5, 40))
        for host in range(4)
        for domain in rates
    }
    counts = {
        host: (int(rng.binomial(size, rates[host[3:]])), size)
        for host, size in sizes.items()
    }

    def sum_counts(host_suffix):
        return np.sum(
            [count for host, count in counts.items() if host.endswith(host_suffix)],
            axis=0,
        )

    def estimate_prior_strength(offset):
        excess = scale = 0
        for group_key in {host[offset:] for host in counts}:
            (n_bad, n_pages), (parent_bad, parent_pages) = sum_counts(
                group_key
            ), sum_counts(group_key[3:])
            if 0 < (rate := parent_bad / parent_pages) < 1:
                excess += (n_bad - n_pages * rate) ** 2 / (
                    n_pages * rate * (1 - rate)
                ) - (1 - n_pages / parent_pages)
                scale += (n_pages - 1) * (1 - n_pages / parent_pages)
        return max(1 / max(excess / scale, 1 / 201) - 1, 4)

    urls_df = table(spark, "url string", [[f"http://{host}/"] for host in counts])
    verdict_rows = evaluate_urls(
        urls_df, table(spark, RULES), make_labelled_pages(spark, counts)
    ).collect()
    for row in verdict_rows:
        rate = (sum_counts("")[0] + 0.5) / (sum_counts("")[1] + 2)
        for offset in (6, 3, 0):
            n_bad, n_pages = sum_counts(row.host[offset:]) - (
                sum_counts(row.host[offset - 3 :]) if offset else 0
            )
            rate = (n_bad + estimate_prior_strength(offset) * rate) / (
                concentration := n_pages + estimate_prior_strength(offset)
            )
        bound = beta_quantile(rate * concentration, (1 - rate) * concentration)
        assert row.bad_rate == pytest.approx(rate) and row.verdict == (
            "block" if bound > 0.4 else "allow"
        )
    assert {row.verdict for row in verdict_rows} == {"allow", "block"}


def test_handles_tied_and_incomplete_rules_and_preserves_extra_columns(spark):
    rules = [
        ("a.com", "/x", "allow"),
        ("a.com", "/x", "block"),
        ("B.com", None, "allow"),
        ("com", "/y", "block"),
    ]
    rules += [(None, "/", "block"), ("c.com", "/", None)]
    pages_df = table(
        spark,
        "url string",
        [["http://a.com/x1"], ["http://b.com/y"], ["http://c.com/"], [None]],
    )
    verdicts_df = evaluate_urls(
        with_conflicting_columns(pages_df, "verdict", "rules", "domain"),
        table(spark, RULES, rules),
        table(spark, OUTCOMES),
    )
    assert_same_rows(
        verdicts_df.select("rule", "verdict"),
        [("a.com/x", "block"), ("b.com", "allow"), *[(None, "allow")] * 2],
    )
    assert_conflicting_columns_preserved(verdicts_df, "rules", "domain")


def test_thousands_of_rules_on_one_host_match_linear_search(spark):
    rng = np.random.default_rng(1)
    hosts = ["big.test", "a.big.test", "test", "notbig.test"]

    def generate_path(min_length, max_length):
        return "/" + "".join(
            rng.choice(list("abé😀/"), rng.integers(min_length, max_length))
        )

    rule_hosts = rng.choice(hosts[:3], 3000, p=[0.8, 0.1, 0.1]).tolist()
    rules = [
        (host, generate_path(4, 9), str(rng.choice(["allow", "block"])))
        for host in rule_hosts
    ]
    pages = [(hosts[i % 4], generate_path(0, 12)) for i in range(400)]

    def compute_expected_row(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            host,
            path,
            best_rule and best_rule[0] + best_rule[1],
            best_rule[2] if best_rule else "allow",
        )

    urls_df = table(
        spark, "url string", [[f"http://{host}{path}"] for host, path in pages]
    )
    verdicts_df = evaluate_urls(
        urls_df, table(spark, RULES, rules), table(spark, OUTCOMES)
    )
    expected = [compute_expected_row(*page) for page in pages]
    assert_same_rows(verdicts_df.select("host", "path", "rule", "verdict"), expected)
    assert 50 < sum(rule is not None for _, _, rule, _ in expected) < 350


def test_pages_failing_quality_rules_are_labelled_bad(spark):
    render_html = (
        '<html lang="en"><script>if (a < b) $$("#|#")</script><p>{}</p>'.format
    )
    pages = [(str(seed), render_html(generate_text(seed, 80))) for seed in range(20)]
    edge_cases = [
        ("stuffed", render_html(generate_text(1, 80).replace(" ", "$$$ "))),
        ("unfetched", None),
        ("empty", ""),
    ]
    outcomes_df = quality_outcomes(
        table(spark, "url string, html string", pages + edge_cases)
    )
    assert_same_rows(
        outcomes_df,
        [*((url, False) for url, _ in pages), ("stuffed", True), ("empty", True)],
    )
