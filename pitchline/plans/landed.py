"""Access to one folder of landed tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.session import cut_lineage, prepare
from pitchline.sources.feeds import FEEDS, read_landed, validate_landed_schema


@dataclass
class Landed:
    """The landed tables below ``root`` (``<root>/<name>.parquet``), read with their declared schemas.

    With ``before``, only replies fetched before that instant: the tables as they were then. With ``store``, what
    ``parsed`` gives is written once and read again by every later step of the job.
    """

    spark: SparkSession
    root: str
    before: dt.datetime | None = None
    store: bool = False
    _stored: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        prepare(self.spark)

    def table(self, name: str) -> DataFrame:
        table = read_landed(self.spark, self.root, name)
        return table.filter(F.col("fetched_at") < F.lit(self.before)) if self.before and name in FEEDS else table

    def parsed(self, name: str, parse: Callable[[], DataFrame]) -> DataFrame:
        """The table that ``parse`` makes of the replies; stored under ``name`` if several steps need it."""
        if not self.store:
            return parse()
        if name not in self._stored:
            self._stored[name] = cut_lineage(parse())
        return self._stored[name]

    def validate(self, *names: str) -> None:
        """Fail early if a landed table lacks a declared column or stores another type."""
        for name in names:
            validate_landed_schema(self.spark, self.root, name)
