"""Allowing and blocking URLs by lists of rules, through Bloom filter cascades instead of joins.

A rule's key is its host followed by its path, such as ``example.net/en/``. A URL's keys are the
suffixes of its host, each followed by the prefixes of its path, in the shapes that some rule has.
The keys of all URLs are the universe of the cascade, which makes its answers exact for them. Only
built-in functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstsight.llm.bloom_cascade import build_cascade
from firstsight.scale import aggregate, evaluate_once, lookup
from firstsight.session import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ADDED_COLUMNS = ("host", "path", "rule", "verdict")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_filter_bytes: int = 16 << 20,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the deciding ``rule`` and a ``verdict``.

    The host follows the first ``://`` and has A-Z lower-cased; the path ends at ``?`` or ``#``.
    Both are empty for a URL that is null or has no ``://``. A rule (``host``, ``path``,
    ``verdict``) fits its host and all subdomains, if the URL's path starts with the rule's. The
    longest rule wins, then the one with the longer host. Without one, the ``default`` holds.

    A rule's path is empty, null or starts with ``/``; rules with another path, without a host or
    with an unknown verdict are skipped. A rule that is listed with both verdicts blocks. Repeated
    rows are each judged, no rows give no rows, and other columns stay unless they have one of the
    added names. A list whose cascade would exceed ``max_filter_bytes`` is joined instead.
    """
    listed = materialize(_build_rule_keys(rules))
    shapes = listed.selectExpr(
        "collect_set(labels)", "collect_set(path_length)"
    ).first()
    keys = _candidate_keys(*shapes)
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    urls = pages.drop(*_ADDED_COLUMNS).select(
        F.struct("*").alias("row"), _ascii_lower(host).alias("host"), path.alias("path")
    )

    seen = urls.select(F.explode(keys).alias("key"), F.lit(False).alias("member"))
    universe = seen.union(listed.selectExpr("key", "true"))
    is_listed = build_cascade(
        aggregate(universe, ["key"], member="max(member)"), max_filter_bytes
    )
    verdicts = listed.selectExpr("key", "blocks AS member")
    if is_listed and (is_blocked := build_cascade(verdicts, max_filter_bytes)):
        winner = F.array_max(
            F.transform(F.filter(keys, is_listed.contains), _precedence)
        )
        judged = evaluate_once(urls, "rule", winner["key"])
        judged = judged.withColumn("blocks", is_blocked.contains(F.col("rule")))
    else:
        judged = _classify_by_join(urls, keys, listed)
    verdict = (
        F.when(F.isnull("rule"), default).when(F.col("blocks"), BLOCK).otherwise(ALLOW)
    )
    return judged.select("row.*", "host", "path", "rule", verdict.alias("verdict"))


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    usable = (
        rules.select(_ascii_lower(F.col("host")).alias("host"), "path", "verdict")
        .fillna({"path": ""})
        .filter("host RLIKE '^[^/]+$' AND (path = '' OR path LIKE '/%')")
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
    )
    return aggregate(
        usable,
        [F.concat("host", "path").alias("key")],
        blocks=f"max(verdict = '{BLOCK}')",
        labels="max(size(split(host, '[.]')))",
        path_length="max(length(path))",
    )


def _candidate_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """A host or path that is shorter than a shape stands whole, which gives a key that fits too."""
    counts, lengths = (
        f"CAST(array({', '.join(map(str, sorted(shapes)))}) AS array<int>)"
        for shapes in (label_counts, path_lengths)
    )
    suffixes = (
        f"array_distinct(transform({counts}, n -> substring_index(host, '.', -n)))"
    )
    prefixes = f"array_distinct(transform({lengths}, n -> left(path, n)))"
    return F.expr(
        f"flatten(transform({suffixes}, s -> transform({prefixes}, p -> concat(s, p))))"
    )


def _precedence(key: Column) -> Column:
    host_length = F.length(F.substring_index(key, "/", 1))
    return F.struct(
        F.length(key).alias("length"), host_length.alias("host"), key.alias("key")
    )


def _classify_by_join(urls: DataFrame, keys: Column, listed: DataFrame) -> DataFrame:
    places = urls.select("host", "path").distinct()
    candidates = materialize(places.withColumn("key", F.explode(keys)))
    winners = (
        lookup(candidates, listed, ["key"], "host, path")
        .groupBy("host", "path")
        .agg(
            F.max_by(F.struct("key", "blocks"), _precedence(F.col("key"))).alias(
                "winner"
            )
        )
        .selectExpr("host", "path", "winner.key AS rule", "winner.blocks")
    )
    numbered = materialize(urls.withColumn("row_id", F.monotonically_increasing_id()))
    return lookup(numbered, winners, ["host", "path"], "row_id", "left")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
