"""Tests for host reputation and URL classification. All hosts and labels are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from retailflow.llm.hosts import (
    RULE_COLUMNS,
    beta_lower_bound,
    host_reputation,
    classify_urls,
)
from tests.comparison import assert_same_rows, create_df
from tests.llm.corpus import documents

PAGES = "page_id long, url string, host string, path string"
OUTCOMES = "url string, bad boolean"


def outcomes(spark, host_counts: dict[str, tuple[int, int]]):
    """Create page labels from ``{host: (bad_count, labelled_count)}``, plus one unlabelled page."""
    rows = [
        (f"http://{host}/{page}", page < bad)
        for host, (bad, total) in host_counts.items()
        for page in range(total)
    ]
    return create_df(spark, OUTCOMES, [*rows, ("http://unlabelled.test/", None)])


def test_longest_matching_rule_takes_precedence(spark_without_broadcasts):
    spark = spark_without_broadcasts
    rules = [
        ("com", "/", "allow"),
        ("example.com", "/en/", "block"),
        ("www.example.com", "/en/", "allow"),
    ]
    rules += [
        rules[0],
        (None, "/", "block"),
        ("tie.test", "/", "allow"),
        ("tie.test", "/", "block"),
    ]
    cases = {
        "HTTP://Blog.Example.COM/en/A?b#c": (
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://b/en/": ("example.com", "", None, "allow"),
        "http://É.org:80/a\nb": ("É.org:80", "/a\nb", None, "allow"),
        "http://tie.test/"
        + "x" * 100_000: ("tie.test", "/" + "x" * 100_000, "tie.test/", "block"),
        **dict.fromkeys([None, "", "example.com/en/"], ("", "", None, "allow")),
    }
    pages_df = documents(
        spark, [(None, url, "other", "other") for url in cases] * 2, PAGES
    )
    classified_df = classify_urls(
        pages_df, outcomes(spark, {}), create_df(spark, RULE_COLUMNS, rules)
    )
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict").collect(),
        list(cases.values()) * 2,
    )


def test_hosts_with_few_labels_use_domain_prior(spark):
    host_counts = {
        f"h{host}.good{site}.test": (host % 3, 20)
        for site in range(60)
        for host in range(4)
    }
    host_counts |= {f"www.shop{site}.co.uk": (site % 2, 20) for site in range(5)}
    host_counts |= {f"h{host}.farm.co.uk": (20 - host % 2, 20) for host in range(8)}
    host_counts |= {
        "hacked.good0.test": (190, 200),
        "unlucky.good1.test": (1, 1),
        "big.good2.test": (30, 1000),
    }
    host_counts |= {"new.farm.co.uk:8080": (1, 1)}
    expected_verdicts = {
        "h0.farm.co.uk": "block",
        "new.farm.co.uk:8080": "block",
        "unseen.farm.co.uk": "allow",
        "hacked.good0.test": "block",
        "new.good0.test": "allow",
        "unlucky.good1.test": "allow",
        "other.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    pages_df = documents(
        spark,
        [(1, f"https://{host}/", None, None) for host in expected_verdicts],
        PAGES,
    )
    classified_df = classify_urls(
        pages_df, outcomes(spark, host_counts), create_df(spark, RULE_COLUMNS, [])
    )
    assert dict(classified_df.select("host", "verdict").collect()) == expected_verdicts
    # An unlabelled host inherits its domain's high bad rate, but between-host variance is too high here to block it.
    unseen_host = classified_df.filter("host = 'unseen.farm.co.uk'").first()
    assert unseen_host.bad_rate > 0.8 and 0.4 < unseen_host.lower_bound < 0.5


def test_beta_lower_bound_approximates_quantile(spark):
    shapes = [
        (alpha, beta)
        for alpha in (0.01, 0.5, 1.0, 3.0, 200.0)
        for beta in (0.4, 1.0, 5.0, 1000.0)
    ]
    df = create_df(spark, "alpha double, beta double", shapes)
    bounds = [
        row[0]
        for row in df.select(beta_lower_bound(df.alpha, df.beta, 1.645)).collect()
    ]
    sample_quantiles = [
        np.quantile(np.random.default_rng(1).beta(*shape, 100_000), 0.05)
        for shape in shapes
    ]
    assert bounds == pytest.approx(sample_quantiles, abs=0.02)


def test_shrinkage_reduces_error_and_bounds_cover_true_rates(spark):
    rng, true_rates = np.random.default_rng(1), {}
    for site, mean in enumerate(rng.beta(2, 5, 60)):
        true_rates |= {
            f"h{host}.site{site}.test": rng.beta(20 * mean, 20 * (1 - mean))
            for host in range(8)
        }
    host_counts = {
        host: (int(rng.binomial(5, rate)), 5) for host, rate in true_rates.items()
    }
    estimates = (
        host_reputation(
            create_df(spark, "host string", []), outcomes(spark, host_counts)
        )
        .filter("labelled = 5")
        .collect()
    )

    raw_error = sum(
        (bad / total - true_rates[host]) ** 2
        for host, (bad, total) in host_counts.items()
    )
    assert (
        sum((row.bad_rate - true_rates[row.host]) ** 2 for row in estimates)
        < 0.5 * raw_error
    )
    assert (
        len(estimates) == len(true_rates)
        and np.mean([row.lower_bound <= true_rates[row.host] for row in estimates])
        > 0.85
    )
