"""Odds snapshots: one reply per betting event and requested time.

Besides the flat parse, each reply can be reduced in place to the single quote a pricing rule needs, with
array functions over the parsed ``bookmakers`` list. The reduction runs before any shuffle, so only one
small struct per reply crosses the network, however many books and markets the reply lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchline.functions.betting import american_to_decimal
from pitchline.functions.text import utc_instant
from pitchline.schemas import BOOK, MARKET, OUTCOME
from pitchline.sources.feeds import distinct_replies, usable_replies

TOTALS = "totals"


def odds_replies(raw: DataFrame, dedupe: bool = True, fmt: str | None = None) -> DataFrame:
    """Usable replies with a ``data`` object: ``payload_seq, event_id, odds_format, snapshot_ts, books``."""
    replies = usable_replies(raw, "odds_feed", keep=["event_id", "odds_format"])
    if fmt is not None:
        replies = replies.filter(F.col("odds_format") == fmt)
    replies = replies.filter(F.col("j.data").isNotNull())
    if dedupe:
        replies = distinct_replies(replies)
    return replies.select(
        "payload_seq", "event_id", "odds_format",
        utc_instant(F.col("j.timestamp")).alias("snapshot_ts"),
        F.col("j.data.bookmakers").alias("books"),
    )


def parse_odds_feed(raw: DataFrame) -> DataFrame:
    """One row per bookmaker, market and outcome, with 0-based positions.

    An empty or absent list at any level gives one row whose columns from that level down are null, so a
    snapshot without bookmakers still appears. Prices are as quoted.
    """
    return (
        odds_replies(raw, dedupe=True)
        .select("payload_seq", "event_id", "odds_format", "snapshot_ts",
                F.posexplode_outer("books").alias("book_pos", "b"))
        .select("*", F.posexplode_outer("b.markets").alias("market_pos", "m"))
        .select("*", F.posexplode_outer("m.outcomes").alias("outcome_pos", "o"))
        .select(
            "payload_seq", "event_id", "odds_format", "snapshot_ts",
            F.col("book_pos").cast("int").alias("book_pos"), F.col("b.key").alias("Sportbook"),
            F.col("market_pos").cast("int").alias("market_pos"), F.col("m.key").alias("market"),
            F.col("outcome_pos").cast("int").alias("outcome_pos"),
            F.col("o.name").alias("name"), F.col("o.price").alias("price"), F.col("o.point").alias("point"),
        )
    )


def decimal_quotes(quotes: DataFrame) -> DataFrame:
    """Every named outcome with its price on the decimal scale (American prices converted)."""
    return quotes.filter(F.col("name").isNotNull()).select(
        "payload_seq", "book_pos", "market_pos", "outcome_pos", "odds_format", "price",
        F.when(F.col("odds_format") == "american", american_to_decimal(F.col("price")))
        .when(F.col("odds_format") == "decimal", F.col("price")).alias("decimal_price"),
    )


# ---------------------------------------------------------------------------------------- per-reply quote rules

def _or_empty(arr: Column, element: T.DataType) -> Column:
    return F.coalesce(arr, F.array().cast(T.ArrayType(element)))


def _book_markets(books: Column) -> Column:
    """All (book key, market) pairs of a reply in book then market order."""
    return F.flatten(F.transform(
        _or_empty(books, BOOK),
        lambda b: F.transform(_or_empty(b["markets"], MARKET),
                              lambda m: F.struct(b["key"].alias("book"), m.alias("m"))),
    ))


def _named(outcomes: Column, *names: str) -> Column:
    return F.filter(_or_empty(outcomes, OUTCOME), lambda o: o["name"].isin(*names))


def _complete_totals(books: Column) -> Column:
    """The totals markets of a reply that quote both 'Over' and 'Under', in book then market order."""
    return F.filter(
        _book_markets(books),
        lambda p: (p["m"]["key"] == TOTALS)
        & F.exists(_or_empty(p["m"]["outcomes"], OUTCOME), lambda o: o["name"] == "Over")
        & F.exists(_or_empty(p["m"]["outcomes"], OUTCOME), lambda o: o["name"] == "Under"),
    )


def _quote(market: Column) -> Column:
    """Line and prices of a complete market, from its first Over and first Under."""
    over = F.get(_named(market["m"]["outcomes"], "Over"), 0)
    under = F.get(_named(market["m"]["outcomes"], "Under"), 0)
    return F.struct(
        over["point"].alias("TotalRunsLine"), over["price"].alias("TotalOverOdds"),
        under["price"].alias("TotalUnderOdds"), market["book"].alias("Sportbook"),
    )


def book_quotes(books: Column) -> Column:
    """The quote of every bookmaker of a reply: like ``first_complete_quote``, but one per bookmaker key.

    A key that is listed twice counts once, by its first complete market. Null keys are left out.
    """
    named = F.filter(_complete_totals(books), lambda p: p["book"].isNotNull())
    keys = F.transform(named, lambda p: p["book"])
    return F.transform(F.filter(named, lambda p, i: F.array_position(keys, p["book"]) == i + 1), _quote)


def first_complete_quote(books: Column) -> Column:
    """The first totals market, in book then market order, quoting both 'Over' and 'Under'.

    Struct of ``Sportbook`` (book key), ``TotalRunsLine`` (point of its first Over), ``TotalOverOdds`` and
    ``TotalUnderOdds`` (prices of its first Over and first Under); all null when no market qualifies.
    """
    # Read inside a lambda, which finds the market once and not again for each field.
    return F.get(F.transform(F.slice(_complete_totals(books), 1, 1), _quote), 0)


def first_over_quote(books: Column) -> Column:
    """The first 'Over' outcome of any totals market, in book, market and outcome order.

    Struct of ``OverUnderTotal`` (its point) and ``price`` (as quoted); null fields when there is none.
    """
    overs = F.flatten(F.transform(
        F.filter(_book_markets(books), lambda p: p["m"]["key"] == TOTALS),
        lambda p: _named(p["m"]["outcomes"], "Over"),
    ))
    first = F.get(overs, 0)
    return F.struct(first["point"].alias("OverUnderTotal"), first["price"].alias("price"))


def first_market_quote(books: Column) -> Column:
    """Line and prices from the first totals market only, with no fallback to later ones.

    Struct of ``TotalRunLine`` (point of the later of the last Over and the last Under), ``OddsOver`` and
    ``OddsUnder`` (prices of the last Over and the last Under).
    """
    market = F.get(F.filter(_book_markets(books), lambda p: p["m"]["key"] == TOTALS), 0)["m"]
    last_over = F.try_element_at(_named(market["outcomes"], "Over"), F.lit(-1))
    last_under = F.try_element_at(_named(market["outcomes"], "Under"), F.lit(-1))
    last_either = F.try_element_at(_named(market["outcomes"], "Over", "Under"), F.lit(-1))
    return F.struct(last_either["point"].alias("TotalRunLine"), last_over["price"].alias("OddsOver"),
                    last_under["price"].alias("OddsUnder"))
