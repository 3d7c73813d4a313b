"""URL filters: pattern rules found through their rarest literal word.

Every rule has a regular expression and the literal words that any fitting URL
must hold. The rule is filed under the one of them that the fewest URLs hold.
The words of a URL fetch its candidate rules, and only those expressions run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textvec.llm.text import ascii_lower, string_array, table_of

WORD = r"[^0-9A-Za-z]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched against host and path; ``words`` must stand whole in both."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    site: bool = False


def site_rule(verdict: str, site: str) -> Rule:
    """A rule like ``example.org/docs/``: the host, its subdomains, and paths that start so."""
    host, slash, path = site.partition("/")
    whole = path.rsplit("/", 1)[0] if "/" in path else ""  # the last part may go on in the URL
    words = [w for w in re.split(WORD, f"{host}/{whole}") if w]
    return Rule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(words), True)


SITES = (
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
)

#: Pages without prose, by a word in their address.
PATTERNS = tuple(
    Rule(f"*/{w}", "block", rf"/{w}(?:[/.]|$)", (w,))
    for w in ("login", "signin", "signup", "register", "cart", "checkout", "search", "feed", "tag", "tags", "ads")
) + tuple(
    Rule(f"*{w}*", "block", rf"^[^/]*\b{w}\b", (w,)) for w in ("casino", "porn", "xxx", "ads", "adserver", "tracker")
)


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(
    pages: DataFrame,
    rules: tuple[Rule, ...] = SITES + PATTERNS,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per input row: id, host, path, ``rule`` and ``verdict``.

    Of the fitting site rules the longest wins (ties: the later in text order);
    without one, any fitting pattern rule blocks or allows, a block first; else
    ``default``. Null URLs and those without ``://`` have an empty host and
    path and get the default. Repeated rows are judged one by one.
    """
    spark = pages.sparkSession
    urls = pages.select(
        F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"),
        url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
    ).withColumn("words", F.array_distinct(F.split(F.concat("host", F.lit("/"), "path"), WORD)))

    literals = sorted({w for r in rules for w in r.words})
    held = urls.select(F.explode(F.array_intersect(string_array(literals), "words")).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # one row per rule word at most
    index = table_of(
        spark,
        [
            {"word": min(r.words, key=lambda w: (counts.get(w, 0), w)), "rule": r.name, "given": r.verdict, "pattern": r.pattern, "site": r.site}
            for r in rules
        ],
        "word string, rule string, given string, pattern string, site boolean",
    )
    filed = string_array(sorted({min(r.words, key=lambda w: (counts.get(w, 0), w)) for r in rules}))
    tried = (
        urls.select("_row", "_id", "host", "path", F.explode_outer(F.array_intersect("words", filed)).alias("word"))
        .join(F.broadcast(index), "word", "left")  # as many rows as there are rules
        .withColumn("fits", F.expr("concat(host, path) rlike pattern"))
    )
    site = F.when(F.col("fits") & F.col("site"), F.struct(F.length("rule").alias("length"), "rule", "given"))
    other = F.when(F.col("fits") & ~F.col("site"), F.col("given"))
    return (
        tried.groupBy("_row")
        .agg(
            F.first("_id").alias(id_col), F.first("host").alias("host"), F.first("path").alias("path"),
            F.max(site).alias("best"), F.max(other).alias("other"),
        )
        .select(
            id_col, "host", "path", F.col("best.rule").alias("rule"),
            F.coalesce(F.col("best.given"), F.col("other"), F.lit(default)).alias("verdict"),
        )
    )
