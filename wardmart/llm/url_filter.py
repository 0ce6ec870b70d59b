"""Rule-based URL classification, falling back to character models trained on rule-labelled URLs."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    nvl,
    regexp_extract,
    translate,
    when,
)

from wardmart.llm.url_model import UrlModel, fit_url_model
from wardmart.scratch import ScratchSpace

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    scratch: ScratchSpace,
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the output of :func:`apply_rules` with model scores and a ``verdict`` for every row.

    A URL that matches no rule is blocked if its ``block_probability``, calibrated from its
    ``log_ratio``, exceeds ``threshold``. If no model is given, one is fitted on the rule-labelled
    URLs; if there are none, all URLs are allowed. A null URL is treated as an empty string.
    """
    labelled = apply_rules(pages, rules)
    if model is None:
        model = fit_url_model(
            labelled.withColumn("rejected", col("verdict") == BLOCK), scratch
        )
    prediction = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        model.with_log_ratio(labelled, scratch)
        .withColumn("block_probability", model.rejection_probability(col("log_ratio")))
        .withColumn("verdict", coalesce("verdict", prediction))
    )


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` for each input row.

    ``rules`` maps a host and path prefix, such as ``example.org/es/``, to ``allow`` or ``block``.
    A rule matches URLs on that host or its subdomains whose path starts with the prefix. The
    longest matching rule takes precedence, with ties broken by the longer host. If none matches,
    ``rule`` and ``verdict`` are null. Host and path are empty if the URL is null or lacks ``://``.
    Duplicate rows and null ids are preserved.
    """
    host, path = (
        regexp_extract(nvl("url", lit("")), _HOST_AND_PATH_PATTERN, n) for n in (1, 2)
    )
    parsed = pages.select(
        "page_id",
        "url",
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    )
    match_exprs = [
        when(_matches_rule(rule), array(lit(rule), lit(rules[rule])))
        for rule in sorted_rules
    ]
    best_match = coalesce(*match_exprs, lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _matches_rule(rule: str) -> Column:
    domain, slash, path = rule.partition("/")
    host = col("host")
    return ((host == domain) | host.endswith(f".{domain}")) & col("path").startswith(
        slash + path
    )
