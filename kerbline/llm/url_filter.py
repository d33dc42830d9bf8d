"""Allowing and blocking URLs by long lists of pattern rules, in built-in functions only.

Each rule is filed under the one of its literal tokens that is rarest among the URLs. A URL's tokens
fetch the few rules that could fit it, and only those run their regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.texts import ascii_lower
from kerbline.scratch import materialize
from kerbline.toolkit.joins import prepare_for_skew_join, materialize_lookup

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[A-Za-z0-9]+"
# A run that touches a wildcard or the open end of the path may be only part of a URL's token.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Every URL has this token. Rules without a literal token are filed under it.
_CATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Give every row its ``page_id``, ``host``, ``path``, deciding ``rule`` and ``verdict``.

    The host follows the first ``://`` of ``url``, with A-Z lower-cased, and the path follows it up
    to any query or fragment. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains, if
    the URL's path starts with its path, in which ``*`` stands for any text. A null or empty host or
    path fits all, and a rule without a verdict is ignored. The longest rule wins; of equally long
    ones, ``block`` beats ``allow`` and then the last by name wins. Without a rule ``default``
    applies.

    Null and repeated ids are passed through. Other columns are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    located = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    location = F.concat("host", "path")
    tokens = F.array_union(
        F.regexp_extract_all(location, F.lit(_TOKEN_PATTERN), 0),
        F.lit([_CATCH_ALL_TOKEN]),
    )
    url_tokens = (
        located.select("host", "path").distinct().withColumn("token", F.explode(tokens))
    )
    decided = (
        url_tokens.join(materialize_lookup(index_rules(rules, url_tokens)), "token")
        .filter(F.regexp_like(location, F.col("regex")))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best"))
    )
    return located.join(
        prepare_for_skew_join(decided), ["host", "path"], "left"
    ).select(
        "page_id",
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Give each ``rule`` its ``verdict``, ``regex`` and the ``token`` that it is filed under."""
    host = ascii_lower(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    literals = F.regexp_extract_all(
        F.concat_ws(" ", host, path), F.lit(_WHOLE_TOKEN_PATTERN), 0
    )
    options = materialize(
        rules.dropna(subset="verdict").select(
            F.concat(host, path).alias("rule"),
            "verdict",
            _build_rule_regex(host, path).alias("regex"),
            F.explode_outer(literals).alias("token"),
        )
    )
    used = materialize_lookup(options.select("token").distinct())
    counts = url_tokens.join(used, "token", "left_semi").groupBy("token").count()
    rarest = F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token"))
    return (
        options.join(prepare_for_skew_join(counts), "token", "left")
        .groupBy("rule", "verdict", "regex")
        .agg(F.coalesce(rarest, F.lit(_CATCH_ALL_TOKEN)).alias("token"))
    )


def _build_rule_regex(host: Column, path: Column) -> Column:
    """Write a rule as a pattern over host and path. Its wildcards never backtrack."""
    own_host = F.concat(
        F.lit(r"(?:[^/]*\.)?"), F.regexp_replace(host, r"\p{Punct}", r"\\$0")
    )
    literal_path = F.regexp_replace(path, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.concat(
        F.lit(r"(?s)\A"),
        F.when(host == "", "[^/]*").otherwise(own_host),
        F.lit(r"(?=/|\z)"),
        F.regexp_replace(literal_path, r"\*([^*]*)", "(?>.*?$1)"),
    )
