"""Schema-level operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def empty_columns(df: DataFrame) -> list[str]:
    """Names of the columns that are null in every row; one aggregation pass, one row to the driver."""
    if not df.columns:
        return []
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if counts[f"c{i}"] == 0]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Remove every column that is null in all rows. The result's schema depends on the data."""
    return df.drop(*empty_columns(df))


_DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def finite_number(text: Column) -> Column:
    """A text that reads as a finite decimal number, white space around it aside; null for any other text.

    A plain cast would also read 'NaN', 'Infinity' and '1d'.
    """
    bare = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    number = F.when(bare.rlike(_DECIMAL_NUMBER), bare.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def assign_feature_roles(df: DataFrame, categoricals: list[str], keys: list[str] | None = None) -> DataFrame:
    """Make ``categoricals`` texts as given and all other columns numbers, null where unreadable; ``keys`` stay.

    A column's role depends on these lists only, never on the values in it.
    """
    kept = [*categoricals, *(keys or [])]
    return df.select(*[
        F.col(f"`{c}`").cast("string").alias(c) if c in categoricals else F.col(f"`{c}`") if c in kept
        else finite_number(F.col(f"`{c}`").cast("string")).alias(c) for c in df.columns])


def _differs(old: Column, new: Column, dtype: str) -> Column:
    """Whether two values differ; null equals null, and a difference that rounding can make does not count."""
    if dtype in ("double", "float"):
        near = F.abs(old - new) <= 1e-9 * F.greatest(F.abs(old), F.abs(new), F.lit(1.0))
        return ~(old.eqNullSafe(new) | F.coalesce(near, F.lit(False)))
    return ~old.eqNullSafe(new)


def row_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``key, change, changed_columns`` for every row that two versions of a table do not share.

    ``change`` is 'added', 'removed' or 'changed'; only the last names the differing columns, in the order of ``new``
    and joined by commas. ``key`` is unique in both versions.
    """
    names = [c for c in new.columns if c != key]
    sides = [df.select(key, F.struct(*[F.col(f"`{c}`") for c in names]).alias(side)) for df, side in ((old, "o"), (new, "n"))]
    both = sides[0].join(sides[1], key, "full").filter(~F.col("o").eqNullSafe(F.col("n")))
    types = dict(new.dtypes)
    changed = F.concat_ws(",", *[F.when(_differs(F.col("o")[c], F.col("n")[c], types[c]), c) for c in names])
    change = F.when(F.col("o").isNull(), "added").when(F.col("n").isNull(), "removed").otherwise("changed")
    # The generator keeps Spark from repeating the long comparison in the filter and in each output column.
    found = both.select(key, change.alias("change"), F.explode(F.array(changed)).alias("changed_columns"))
    return (found.filter((F.col("change") != "changed") | (F.col("changed_columns") != ""))
            .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns"))))


def conform_columns(df: DataFrame, add: dict[str, str] | None = None, reset: dict[str, str] | None = None,
                    drop: list[str] | None = None, require: list[str] | None = None) -> DataFrame:
    """Add missing columns as typed nulls, blank others, drop some, and fail if required ones are absent."""
    missing = [c for c in (require or []) if c not in df.columns]
    if missing:
        raise ValueError(f"required columns missing: {missing}")
    out = df
    for name, dtype in (add or {}).items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(dtype))
    for name, dtype in (reset or {}).items():
        out = out.withColumn(name, F.lit(None).cast(dtype))
    return out.drop(*[c for c in (drop or []) if c in out.columns])
