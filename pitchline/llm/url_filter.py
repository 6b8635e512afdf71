"""URL filters: rules are indexed by their rarest word, and only rules whose word a URL holds run their pattern."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm.common import broadcast_if_small, stored

#: Words of addresses that carry gambling, drug, adult, loan, advertising, spam and link-farm pages. Hyphens stand for
#: any separator.
UNWANTED = ["casino", "poker", "slots", "free-bets", "sports-betting", "cheap-pills", "online-pharmacy", "viagra",
            "cialis", "porn", "xxx", "payday-loans", "ads-track", "adserver", "doubleclick", "popunder", "warez",
            "gambling", "roulette", "blackjack", "adult", "porno", "sexcam", "sex-videos", "hentai", "nudes", "escorts",
            "camgirls", "spam", "link-farm", "linkfarm", "buy-backlinks", "cheap-backlinks"]
#: Advertising hosts, and pages that an unwanted word alone would block.
PATTERNS = ["||ads.", "||banners.", "||popups.", "@@||adult-education.", "@@/adult-education"]
_WORD = "[a-z0-9]+"


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text behind the host up to ``?``, ``#`` or end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def compile_pattern(rule: str) -> tuple[str, str, list[str]]:
    """(verdict, regular expression, words) of a rule in the syntax of filter lists.

    ``||`` stands for the start of a host or of one of its parent domains, ``|`` for either end of the url, ``*`` for
    anything and ``^`` for a separator or the end. ``@@`` in front makes an exception. Case does not count. The words are
    those that each fitting url holds as whole words.
    """
    body = rule.removeprefix("@@")
    verdict = "block" if body == rule else "allow"
    expression, edges = "(?is)", body.lower()
    if body.startswith("||"):
        expression, body, edges = expression + r"\A[^:/?#]*://(?:[^/?#]*\.)?", body[2:], edges[1:]
    elif body.startswith("|"):
        expression, body = expression + r"\A", body[1:]
    at_end, body = body.endswith("|"), body.removesuffix("|")
    wild = {"*": ".*", "^": r"(?:[^a-z0-9_.%-]|\z)"}
    expression += "".join(wild.get(c) or re.escape(c) for c in body) + (r"\z" if at_end else "")
    return verdict, expression, re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", edges)


def rule_table(spark: SparkSession, places: Iterable[tuple[str, str]], words: Iterable[str],
               patterns: Iterable[str] = ()) -> DataFrame:
    """Rules from ``places`` (verdict, ``host/path``), unwanted ``words`` and ``patterns`` (see ``compile_pattern``).

    A place fits its host and all subdomains where the path starts with the rule's. Words fit anywhere in the url as
    whole words and block. Places beat all else, longer places beat shorter ones, and exceptions beat words and patterns.
    Each rule needs a word by which it is found.
    """
    rows = []
    for verdict, place in places:
        rows.append((place, verdict, True, rf"(?s)\A(?:[^/]*\.)?{re.escape(place)}", re.findall(_WORD, place.lower())))
    for word in words:
        parts = re.findall(_WORD, word.lower())
        rows.append((word, "block", False, r"(?i)(?<![a-z0-9])" + "[^a-z0-9]".join(parts) + r"(?![a-z0-9])", parts))
    for rule in patterns:
        verdict, expression, parts = compile_pattern(rule)
        rows.append((rule, verdict, False, expression, parts))
    if missing := [row[0] for row in rows if not row[4]]:
        raise ValueError(f"rules without a word: {missing}")
    return spark.createDataFrame(rows, "rule string, verdict string, is_place boolean, pattern string, words array<string>")


def _index(rules: DataFrame, words: DataFrame) -> DataFrame:
    """Each rule under that of its whole words which the fewest addresses hold.

    The last word of a place may go on in an address, so it counts only if the rule ends in a separator.
    """
    whole = F.when(F.col("rule").rlike("[A-Za-z0-9]$") & F.col("is_place") & (F.size("words") > 1),
                   F.slice("words", 1, F.size("words") - 1)).otherwise(F.col("words"))
    terms = rules.select("*", F.explode(whole).alias("word"))
    seen = words.join(F.broadcast(terms.select("word").distinct()), "word").groupBy("word").count()
    return (terms.join(seen, "word", "left")
            .groupBy("rule", "verdict", "is_place", "pattern")
            .agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word")))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add host, path, ``rule`` (the place that decides, or null), ``verdict`` and ``word_rule`` to pages (url).

    The longest fitting place decides (of equal length the one last in code points). Without one, ``word_rule`` does: a
    fitting exception, else a fitting word or pattern, the first in code points. All else is allowed. Places look at host
    and path, other rules at the whole url. Null urls and urls without ``://``
    have an empty host and path, so no place fits them. Equal urls are judged once. Columns of the input with the added names are replaced.
    """
    added = ("host", "path", "rule", "verdict", "word_rule")
    url = F.col("url")
    placed = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c not in added], host_of(url).alias("host"),
                          path_of(url).alias("path"))
    addresses = stored(placed.where("url is not null").select(url.alias("address"), F.concat("host", "path").alias("place"))
                       .distinct(), "url-addresses")
    words = addresses.select("address", "place", F.explode(F.array_distinct(F.split(F.lower("address"), "[^a-z0-9]+"))).alias("word"))
    index = broadcast_if_small(stored(_index(rules, words), "url-rules"))
    fitting = words.join(index, "word").where(
        F.rlike(F.when(F.col("is_place"), F.col("place")).otherwise(F.col("address")), F.col("pattern")))
    order = F.struct(F.length("rule"), F.col("rule"))
    decided = stored(fitting.groupBy("address").agg(
        F.max_by(F.when(F.col("is_place"), F.struct("rule", "verdict")), F.when(F.col("is_place"), order)).alias("decides"),
        F.min(F.when(~F.col("is_place"), F.struct("verdict", "rule"))).alias("other")), "url-verdicts")
    return (placed.join(decided, url == F.col("address"), "left")
            .select(*[F.col(f"`{c}`") for c in placed.columns], F.col("decides.rule").alias("rule"),
                    F.coalesce("decides.verdict", "other.verdict", F.lit("allow")).alias("verdict"),
                    F.col("other.rule").alias("word_rule")))
