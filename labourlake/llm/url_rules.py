"""Allow and block rules for URLs, found by hash prefix.

A rule names a host and a path prefix. Each URL is expanded into the host
suffixes and path prefixes that some rule could have, these expressions meet
the rules by a short prefix of their digest, and the full digest confirms a
match, so the rule list can be shared and joined without its plain text.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourlake.functions.columns import join_small
from labourlake.llm.common import ascii_lower, stored

# Hexadecimal digits of a digest that rules and expressions are joined on.
PREFIX_DIGITS = 8

# What a URL gets that no rule fits.
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case.

    Empty for null and for a URL without ``://``.
    """
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where :func:`url_host` finds no URL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def expression_digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The verdict on each row of ``pages``.

    ``rules`` has the columns ``host, path, verdict``. A rule fits its host
    and all subdomains when the URL's path starts with the rule's path. The
    longest rule wins; of equally long ones a block, then the last by text.
    A URL that no rule fits, such as null or text without ``://``, is
    allowed. Repeated rows each get their row.

    Returns ``id_col, host, path, rule, verdict``.
    """
    host, path = F.col("host"), F.col("path")
    rules = rules.select(host, path, "verdict").filter(host != "").distinct()
    rules = stored(
        rules.select(
            F.concat(host, path).alias("rule"),
            "verdict",
            F.size(F.split(host, "[.]")).alias("labels"),
            F.char_length(path).alias("path_length"),
            expression_digest(host, path).alias("digest"),
        ).withColumn("prefix", F.left("digest", F.lit(PREFIX_DIGITS))),
        "url_rules",
    )
    # The few pairs of label count and path length that rules have say which expressions are worth making.
    shapes = [row.asDict() for row in rules.select("labels", "path_length").distinct().collect()]
    shapes = F.from_json(F.lit(json.dumps(shapes)), "array<struct<labels int, path_length int>>")
    judged = pages.select(F.col(id_col).alias(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    suffix = F.expr("substring_index(host, '.', -shape.labels)")
    expressions = (
        judged.filter(host != "")
        .select("host", "path")
        .distinct()
        .select("host", "path", F.explode(shapes).alias("shape"))
        .filter((F.size(F.split(host, "[.]")) >= F.col("shape.labels")) & (F.char_length(path) >= F.col("shape.path_length")))
        .select("host", "path", expression_digest(suffix, F.left(path, F.col("shape.path_length"))).alias("full_digest"))
        .withColumn("prefix", F.left("full_digest", F.lit(PREFIX_DIGITS)))
    )
    strength = F.struct(F.char_length("rule"), F.col("verdict") == "block", "rule", "verdict")
    best = (
        join_small(expressions, rules, "prefix", "inner", row_bound=rules.count())
        .filter(F.col("full_digest") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max(strength).alias("best"))
    )
    return judged.join(best, ["host", "path"], "left").select(
        id_col,
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
    )
