"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


# Scoring classes of a player season, by points per game: the first threshold
# that the value strictly exceeds wins, anything else (null included) is "bad".
SCORING_THRESHOLDS = (("star", 20.0), ("good", 15.0), ("average", 10.0))
# Quality classes of an actor, by mean film rating, with the same rule.
QUALITY_THRESHOLDS = (("star", 8.0), ("good", 7.0), ("average", 6.0))
TIER_DEFAULT = "bad"
TIER_LABELS = ("star", "good", "average", "bad")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tier(value: str | Column, thresholds: Sequence[tuple[str, float]] = SCORING_THRESHOLDS,
         default: str = TIER_DEFAULT) -> Column:
    """Label of the first threshold that ``value`` strictly exceeds, else ``default``.

    A null value matches no threshold and gets the default label.
    """
    v = col_of(value)
    expr = None
    for label, bound in thresholds:
        cond = v > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def tier_sql(value: str, thresholds: Sequence[tuple[str, float]] = SCORING_THRESHOLDS,
             default: str = TIER_DEFAULT) -> str:
    """SQL text of :func:`tier` over the SQL expression ``value``."""
    branches = " ".join(f"WHEN {value} > {bound!r} THEN '{label}'" for label, bound in thresholds)
    return f"CASE {branches} ELSE '{default}' END"


def null_safe_equal_all(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when every pair is equal, treating two nulls as equal."""
    out = F.lit(True)
    for a, b in zip(left, right):
        out = out & a.eqNullSafe(b)
    return out


def json_object(**fields: Column) -> Column:
    """A JSON object text from named columns; null fields are written as null."""
    return F.to_json(F.struct(*[col_of(v).alias(k) for k, v in fields.items()]),
                     {"ignoreNullFields": "false"})


def key_text(cols: Sequence[str | Column]) -> Column:
    """Grain values as text joined by '|', a null written as the empty string."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws("|", *parts)


def any_null(cols: Sequence[str | Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | col_of(c).isNull()
    return out


def seconds_from_minutes_text(c: str | Column) -> Column:
    """Seconds from a 'm:ss' minutes text; null when absent or malformed."""
    text = F.trim(col_of(c))
    ok = text.rlike(r"^[0-9]+:[0-5][0-9]\z")
    minutes = F.regexp_extract(text, r"^([0-9]+):", 1).try_cast("long")
    secs = F.regexp_extract(text, r":([0-9]{2})\z", 1).try_cast("long")
    return F.when(ok, (minutes * 60 + secs).try_cast("int"))


def decimal_text_to_double(c: str | Column) -> Column:
    """A decimal number written with '.' or ',' as separator, as double.

    Empty, NaN and unreadable texts give null.
    """
    text = F.regexp_replace(F.trim(col_of(c)), ",", ".")
    ok = text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
    return F.when(ok, text.try_cast("double"))


def strip_space(column: str | Column) -> Column:
    """Text without white space of any kind at either end."""
    return F.regexp_replace(column, r"\A\s+|\s+\z", "")


def json_value(column: str | Column, kind: str) -> Column:
    """JSON text as a value of type ``kind``; null unless the whole text is one valid JSON value.

    The parser stops after the first value, so the text is read as the one element
    of an array: anything that follows the value then breaks the array.
    """
    text = F.col(column) if isinstance(column, str) else column
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(items) == 1, items[0])
