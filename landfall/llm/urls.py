"""Judging URLs by pattern rules found through their rarest literal token.

A rule is a regular expression with the literal tokens that any URL it fits must
hold. It is filed under the token that the fewest URLs have. A URL's tokens
fetch its candidate rules, and only those run their expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Characters of patterns and tokens up to which the list of rules is sent to every executor.
BROADCAST_CHARS = 10_000_000


@dataclass(frozen=True)
class Rule:
    """A pattern over host and path together, the tokens it needs, and its verdict."""

    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    #: Shown as the rule that decided; None for patterns that only set the verdict.
    name: str | None = None


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host with its subdomains and the start of a path, such as ``example.net/en/``."""
    host, _, path = site.partition("/")
    tokens = [t for t in re.split(r"[^0-9a-z]+", host) if t]
    tokens += re.findall(r"(?<![0-9A-Za-z])[0-9a-z]+(?=[^0-9A-Za-z])", "/" + path)
    return Rule(rf"^([^/]*\.)?{re.escape(host)}/{re.escape(path)}", tuple(tokens), verdict, site)


def word_rule(word: str) -> Rule:
    """Block URLs that have a word between separators anywhere in host or path."""
    return Rule(rf"(?i)(^|[^0-9a-z]){re.escape(word)}([^0-9a-z]|$)", (word,), BLOCK)


SITE_RULES = (site_rule("net/", BLOCK), site_rule("example.net/en/", ALLOW),
              site_rule("example.com/de/", BLOCK), site_rule("org/fr/", ALLOW))
#: Words that mark pages nobody wants to learn from.
WORD_RULES = tuple(map(word_rule, ("spam", "casino", "porn", "xxx", "viagra", "torrent", "phishing")))


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From after the host to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES + WORD_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    Of the site rules that fit, the longest decides; without one, a URL is blocked
    if a word rule fits, else allowed. A null url or one without ``://`` has an
    empty host and path and is allowed. Existing columns of these names are replaced.
    """
    spark = pages.sparkSession
    pages = pages.drop("host", "path", "rule", "verdict").withColumn(
        "host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    tokens = F.array_distinct(F.split(F.lower(F.concat("host", "path")), "[^0-9a-z]+"))
    places = pages.select("host", "path").distinct().withColumn("token", F.explode(tokens))

    listed = spark.createDataFrame(
        [(k, r.pattern, r.name, r.verdict, t) for k, r in enumerate(rules) for t in r.tokens],
        "id int, pattern string, name string, verdict string, token string")
    length = sum(len(r.tokens) * len(r.pattern) + sum(map(len, r.tokens)) for r in rules)
    small = F.broadcast if length <= BROADCAST_CHARS else lambda df: df
    # How many places have each rule's tokens decides which token a rule is filed under.
    needed = listed.select("token").distinct()
    common = places.join(small(needed), "token").groupBy("token").agg(F.count("*").alias("n"))
    rarest = listed.join(common, "token", "left").groupBy("id", "pattern", "name", "verdict").agg(
        F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token"))

    fits = F.expr("rlike(concat(host, path), pattern)")
    strength = F.struct(F.col("name").isNotNull(), F.length("name"), F.col("name"))
    decided = (places.join(small(rarest), "token").where(fits).groupBy("host", "path").agg(
        F.max_by("name", strength).alias("rule"), F.max_by("verdict", strength).alias("verdict")))
    return pages.join(decided, ["host", "path"], "left").select(
        *pages.columns, "rule", F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"))
