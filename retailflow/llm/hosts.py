"""Filter URLs by explicit rules and host reputation.

Reputation is an empirical Bayes estimate of a host's bad page rate. The model is
hierarchical: hosts vary around their registered domain, domains around their
public suffix, and suffixes around the whole crawl, each following a beta
distribution whose dispersion is estimated from the labelled pages. A host with few
labels is shrunk towards its parent levels, while one with many relies on its own
data. A host is blocked only if its posterior lower bound exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    translate,
    when,
)

from retailflow.llm.tasks import checkpoint_to_storage
from retailflow.operators.lookups import lookup

RULE_COLUMNS = "host string, path string, verdict string"
# Common two-label public suffixes. Callers may pass the full Public Suffix List.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

# (child, parent) levels of the hierarchy, from the bottom up.
_LEVELS = (("host", "domain"), ("domain", "suffix"), ("suffix", "crawl"))
# Bounds on the intraclass correlation, and the fallback when it cannot be estimated.
_LEAST_CORRELATION = 0.001
_MOST_CORRELATION = 0.9
_DEFAULT_CORRELATION = 0.1
_MIN_BETA = 0.2


def split_urls(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` from ``url``; both are empty if it is null or lacks ``://``."""
    host, path = (
        coalesce(regexp_extract("url", "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return pages.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )


def host_reputation(
    hosts: DataFrame,
    labelled_pages: DataFrame,
    z_score: float = 1.645,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute the ``labelled`` page count, posterior mean ``bad_rate`` and ``lower_bound`` per distinct ``host``.

    ``labelled_pages`` has one row per page, with its ``url`` and a ``bad`` flag;
    rows with a null flag are ignored. An unlabelled host inherits the estimate
    of its domain or suffix, with their full dispersion as uncertainty.

    :param z_score: the one-sided confidence level of the bound, as a standard normal quantile.
    """
    labels_by_host = split_urls(labelled_pages.select("url", "bad")).groupBy("host")
    label_counts = labels_by_host.agg(
        F.count("bad").alias("pages"), count_if("bad").alias("bad")
    )
    all_hosts = label_counts.unionByName(
        hosts.select("host"), allowMissingColumns=True
    ).groupBy("host")
    totals = all_hosts.agg(
        *(
            coalesce(F.sum(name), lit(0)).cast("double").alias(name)
            for name in ("pages", "bad")
        )
    )
    groups = checkpoint_to_storage(
        totals.withColumns(_domain_and_suffix(col("host"), multi_label_suffixes))
    )

    level_stats = []
    for level, (_, parent) in enumerate(_LEVELS):
        correlation = _intraclass_correlation(groups, parent)
        # Pages within a group are correlated, so down-weight them to their effective sample size for the parent.
        groups = groups.withColumn("worth", 1 / (1 + (col("pages") - 1) * correlation))
        level_stats.append((groups, 1 / correlation - 1))
        weighted_sums = (
            F.sum(col(name) * col("worth")).alias(name) for name in ("pages", "bad")
        )
        groups = checkpoint_to_storage(
            groups.groupBy(*(ancestor for _, ancestor in _LEVELS[level:])).agg(
                *weighted_sums
            )
        )

    posterior = groups.selectExpr("crawl", "bad + 0.5 AS alpha", "pages + 1 AS mass")
    for (child, parent), (groups, concentration) in zip(
        reversed(_LEVELS), reversed(level_stats)
    ):
        with_parent = lookup(
            groups, posterior.select(parent, "alpha", "mass"), parent, spread=child
        )
        # Leave-one-out prior: the parent's posterior excluding this group, widened by the level's dispersion.
        loo_alpha = expr("alpha - bad * worth")
        loo_mass = expr("mass - pages * worth")
        prior_mass = concentration * loo_mass / (concentration + loo_mass + 1)
        posterior_cols = {
            "alpha": prior_mass * loo_alpha / loo_mass + col("bad"),
            "mass": prior_mass + col("pages"),
        }
        posterior = checkpoint_to_storage(
            with_parent.withColumns(posterior_cols).select(
                child, "pages", "alpha", "mass"
            )
        )

    bad_rate = col("alpha") / col("mass")
    lower_bound = beta_lower_bound(col("alpha"), expr("mass - alpha"), z_score).alias(
        "lower_bound"
    )
    return posterior.select(
        "host",
        col("pages").cast("long").alias("labelled"),
        bad_rate.alias("bad_rate"),
        lower_bound,
    )


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: DataFrame,
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Assign each row of ``pages`` (``page_id``, ``url``) a ``verdict`` of ``allow`` or ``block``.

    A rule (see ``RULE_COLUMNS``) matches its host and all subdomains if its path
    is a prefix of the page's path. The longest matching ``rule`` takes precedence,
    and ties go to ``block``. Rules with a null field are ignored. Unmatched pages
    are blocked if the ``lower_bound`` from :func:`host_reputation` exceeds
    ``max_bad_rate``. URLs without a host share the reputation of the empty host.
    """
    parsed = checkpoint_to_storage(
        split_urls(pages.select("page_id", "url")).drop("url")
    )
    reputation = checkpoint_to_storage(host_reputation(parsed, labelled_pages))
    host_lookup = checkpoint_to_storage(
        reputation.join(
            _rules_by_host(reputation.select("host"), rules), "host", "left"
        )
    )
    enriched = lookup(parsed, host_lookup, "host", spread="page_id")
    with_best_rule = enriched.withColumn(
        "best", expr("array_max(filter(rules, rule -> startswith(path, rule.prefix)))")
    )
    reputation_verdict = when(col("lower_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    verdict = coalesce("best.verdict", reputation_verdict).alias("verdict")
    return with_best_rule.select(
        "page_id", "host", "path", "best.rule", verdict, "bad_rate", "lower_bound"
    )


def _domain_and_suffix(
    host: Column, multi_label_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract a host's registered domain and public suffix. An IP address is treated as its own domain."""
    hostname = regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")
    suffix_matches = (
        when(substring_index(hostname, ".", -count).isin(*multi_label_suffixes), count)
        for count in (4, 3, 2)
    )
    num_labels = coalesce(*suffix_matches, lit(1))
    is_ip = hostname.rlike(r"^([0-9.]+|\[.*\])$")
    suffix, domain = (
        call_function("substring_index", hostname, lit("."), -count)
        for count in (num_labels, num_labels + 1)
    )
    return {
        "domain": when(is_ip, hostname).otherwise(domain),
        "suffix": when(is_ip, "").otherwise(suffix),
        "crawl": lit(""),
    }


def _intraclass_correlation(groups: DataFrame, parent: str) -> float:
    """Estimate the beta-binomial intraclass correlation using ANOVA on the groups within each parent."""
    anova_terms = (
        groups.filter("pages > 0")
        .groupBy(parent)
        .agg(
            expr(
                "sum(bad * bad / pages) - sum(bad) * sum(bad) / sum(pages) AS between"
            ),
            expr("count(*) - 1 AS between_freedom"),
            expr("sum(bad - bad * bad / pages) AS within"),
            expr("sum(pages - 1) AS within_freedom"),
            expr("sum(pages) - sum(pages * pages) / sum(pages) AS weight"),
        )
    )
    ss_between, dof_between, ss_within, dof_within, weight = (
        anova_terms.drop(parent).groupBy().sum().first()
    )
    if not dof_between or dof_within < 1 or ss_between + ss_within < 1e-9:
        return _DEFAULT_CORRELATION
    var_within = ss_within / dof_within
    var_between = max(ss_between - dof_between * var_within, 0) / weight
    return min(
        max(var_between / (var_between + var_within), _LEAST_CORRELATION),
        _MOST_CORRELATION,
    )


def beta_lower_bound(alpha: Column, beta: Column, z_score: float) -> Column:
    """Compute the beta quantile corresponding to the normal quantile ``-z_score`` using Paulson's approximation.

    The approximation breaks down for very small parameters, where the bound errs on the low side.
    """
    beta = greatest(beta, lit(_MIN_BETA))
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    quadratic_coeff = mean_a**2 - z_score**2 * var_a
    margin = z_score * sqrt(quadratic_coeff * var_b + mean_b**2 * var_a)
    scaled_odds = alpha * (quadratic_coeff / (mean_a * mean_b + margin)) ** 3
    return when(
        mean_a > z_score * sqrt(var_a), scaled_odds / (scaled_odds + beta)
    ).otherwise(0.0)


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains. The greatest rule struct takes precedence."""
    max_labels = rules.selectExpr("coalesce(max(size(split(host, '[.]'))), 1)").first()[
        0
    ]
    host_suffixes = f"array_distinct(transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels)))"
    rule_struct = "struct(length(host || path) AS length, verdict, host || path AS rule, path AS prefix) AS rule"
    valid_rules = (
        rules.select("host", "path", "verdict")
        .dropna()
        .distinct()
        .selectExpr("host AS ending", rule_struct)
    )
    candidates = hosts.selectExpr("host", f"explode({host_suffixes}) AS ending")
    matched = lookup(candidates, valid_rules, "ending", spread="host", how="inner")
    return matched.groupBy("host").agg(collect_list("rule").alias("rules"))
