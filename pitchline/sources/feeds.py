"""Landed feed tables: typed scans and the 'usable reply' rule shared by every parser.

A reply is usable when ``http_status`` is 200 and its body parses as a JSON object. Landed copies of one
reply share ``payload_seq`` and are identical; parsers that emit one row per element drop the copies after
parsing (so only the pruned, parsed columns are shuffled, never the reply text), while consumers that reduce
with a ``min_by``/``max_by`` rule skip that shuffle because copies cannot change their result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchline.schemas import BODY, CORRUPT, RAW

FEEDS = ("event_feed", "schedule_feed", "boxscore_feed", "odds_feed", "weather_feed", "venue_feed")


class SchemaMismatch(ValueError):
    """A landed table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def validate_landed_schema(spark: SparkSession, root: str, name: str) -> None:
    """Compare a landed table's stored schema (Parquet footer only) with the declared one."""
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(root, name)).schema.fields}
    problems = []
    for field in RAW[name].fields:
        if field.name not in stored:
            problems.append(f"{field.name} missing")
        elif stored[field.name] != field.dataType and not (
            isinstance(field.dataType, T.TimestampType) and isinstance(stored[field.name], T.TimestampNTZType)
        ):
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema (no inference)."""
    return spark.read.schema(RAW[name]).parquet(table_path(root, name))


def parse_body(body: Column, name: str) -> Column:
    return F.from_json(body, BODY[name], {"columnNameOfCorruptRecord": CORRUPT})


def is_json_object(parsed: Column, body: Column) -> Column:
    """Whether a body is a JSON object. One that parses but holds a value of another type than declared is kept:
    only that value is null. The second look at the text runs only for replies that did not fit the types."""
    return parsed.isNotNull() & (parsed[CORRUPT].isNull() | F.json_object_keys(body).isNotNull())


def usable_replies(raw: DataFrame, name: str, keep: Iterable[str] = ()) -> DataFrame:
    """Usable replies of one feed as ``payload_seq, *keep, j`` with ``j`` the parsed body.

    Landed copies are still present; see ``distinct_replies``. Filters on ``j`` would each parse the text again below
    a plain column; they stay above a generator, so every body is parsed once.
    """
    return (
        raw.filter(F.col("http_status") == 200)
        .select("payload_seq", *keep, "body", F.explode(F.array(parse_body(F.col("body"), name))).alias("j"))
        .filter(is_json_object(F.col("j"), F.col("body")))
        .drop("body")
    )


def distinct_replies(replies: DataFrame) -> DataFrame:
    """Drop landed copies (same ``payload_seq``), keeping one parsed row per reply."""
    return replies.dropDuplicates(["payload_seq"])
