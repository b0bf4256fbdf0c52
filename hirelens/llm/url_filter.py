"""URL filtering with a table of allow and block rules on host and path.

Each URL is expanded into candidate rule keys: a suffix of its host followed by a prefix of its
path. Candidates are equi-joined to the rules on a prefix of their SHA-256 digests, and each match
is then verified against the full digest.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import nested_literal
from hirelens.primitives.joins import attach
from hirelens.storage.scratch import materialise

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and ``verdict`` for each ``url``.

    A rule matches URLs on its ``host`` or any subdomain whose path starts with its ``path``. The
    longest rule takes precedence, and ties go to ``block``. If no rule matches, ``rule`` is null
    and the verdict is ``default``. A URL that is null or lacks ``://`` has an empty host and path.
    Every row is evaluated, including duplicates and rows with a null id. A rule with a null path
    matches all paths, and one with a null host or verdict is ignored.
    """
    rules = materialise(
        rules.dropna(subset=["host", "verdict"]).select(
            "verdict",
            _lower_ascii(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
    )
    url = F.coalesce("url", F.lit(""))
    url_pattern = "://([^/?#]*+)([^?#]*+)"
    urls = pages.select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, url_pattern, 1)).alias("host"),
        F.regexp_extract(url, url_pattern, 2).alias("path"),
    )

    rule = F.col("rule")
    digest = F.unhex(F.sha2(rule, 256))
    prefix = F.substring(digest, 1, prefix_bytes).alias("prefix")
    rules_by_prefix = (
        rules.withColumn("rule", F.concat("host", "path"))
        .groupBy(prefix)
        .agg(
            F.collect_set(F.struct(F.hex(digest).alias("digest"), "verdict")).alias(
                "listed"
            )
        )
    )
    candidate_keys = _expand_rule_keys(urls.select("host", "path").distinct(), rules)
    prefix_matches = candidate_keys.select("*", prefix).transform(
        attach, rules_by_prefix, ["prefix"], "inner"
    )
    verified_matches = prefix_matches.select("*", F.inline("listed")).filter(
        F.col("digest") == F.hex(digest)
    )

    precedence = F.struct(F.length(rule), F.col("verdict") == BLOCK, rule, "verdict")
    best_matches = verified_matches.groupBy("host", "path").agg(
        F.max(precedence).alias("winner")
    )
    return attach(urls, best_matches, ["host", "path"]).select(
        *urls.columns,
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _expand_rule_keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each ``host`` and ``path`` into the candidate ``rule`` keys that would match it.

    Only suffix and prefix lengths that occur in ``rules`` are generated, so the fan-out stays
    bounded even for very long URLs.
    """
    host, path = F.col("host"), F.col("path")
    host_depth = F.size(F.split(host, r"\."))
    rule_depths, rule_lengths = rules.agg(
        F.collect_set(host_depth), F.collect_set(F.length(path))
    ).first()

    def explode_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.explode(
            F.filter(
                nested_literal(sorted(sizes), "array<int>"),
                lambda size: size <= max_size,
            )
        )

    expanded = urls.withColumn("depth", explode_sizes(rule_depths, host_depth))
    expanded = expanded.withColumn(
        "length", explode_sizes(rule_lengths, F.length(path))
    )
    host_suffix = F.call_function("substring_index", host, F.lit("."), -F.col("depth"))
    return expanded.select(
        host, path, F.concat(host_suffix, F.left(path, "length")).alias("rule")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
