"""Column expressions with the hospital tables' conventions.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

QTY = T.DecimalType(14, 3)
MONEY = T.DecimalType(18, 4)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def live(c: str | Column = "deleted") -> Column:
    """A row is live when its soft-delete flag is NULL or 0."""
    return F.coalesce(col(c), F.lit(0)) == 0


def is_zero_or_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0)) == 0


def nonempty(c: str | Column) -> Column:
    """Not NULL and not the empty string."""
    c = col(c)
    return c.isNotNull() & (c != "")


def blank_to_null(c: str | Column) -> Column:
    """Trim text and turn '' into NULL."""
    t = F.trim(col(c))
    return F.when(t != "", t)


def empty_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(c != "", c)


def split_pieces(c: str | Column, sep: str = ";") -> Column:
    """Split a separated list: NULL stays NULL and '' gives an empty array.

    Spark's ``split('')`` yields ``['']``; the stored lists use '' to mean
    "none", so that case is mapped to an empty array.
    """
    c = col(c)
    return F.when(c.isNull(), F.lit(None).cast("array<string>")) \
        .when(c == "", F.array().cast("array<string>")) \
        .otherwise(F.split(c, _regex_literal(sep)))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in sep)


def leading_int(c: str | Column) -> Column:
    """The leading digits of a text as an int, 0 when it has none."""
    digits = F.regexp_extract(col(c), r"^(\d+)", 1)
    return F.coalesce(F.when(digits != "", digits).try_cast("int"), F.lit(0))


def period_key(year: str | Column = "period_year", month: str | Column = "period_month") -> Column:
    """``YYYYMM`` text of a (year, month) period."""
    return F.concat(col(year), col(month))


def period_of(ts: str | Column) -> tuple[Column, Column]:
    """(year, month) text of a timestamp or date."""
    ts = col(ts)
    return F.date_format(ts, "yyyy"), F.date_format(ts, "MM")


def to_qty(c: str | Column) -> Column:
    """Text or number to decimal(14,3); NULL when it is not a number."""
    return col(c).try_cast(T.StringType()).try_cast(QTY)


def to_money(c: str | Column) -> Column:
    return col(c).try_cast(T.StringType()).try_cast(MONEY)


def to_bool(c: str | Column) -> Column:
    """JSON true/false (or 1/0) text to boolean; anything else NULL."""
    t = F.lower(F.trim(col(c)))
    return F.when(t.isin("true", "1"), F.lit(True)).when(t.isin("false", "0"), F.lit(False))


def to_ts(c: str | Column) -> Column:
    """ISO text to a wall-clock timestamp, ignoring a trailing zone marker.

    The record system sends wall-clock times; some carry a ``Z``.  Those
    are read as the same wall-clock time (the zone is dropped), which is how
    the information system stores them.  Unparsable text gives NULL.
    """
    t = F.regexp_replace(F.trim(col(c)), r"(Z|[+-]\d\d:?\d\d)$", "")
    t = F.regexp_replace(t, "T", " ")
    full = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?$"),
                  t.try_cast(T.TimestampNTZType()))
    day = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), t.try_cast(T.DateType()).cast(T.TimestampNTZType()))
    return F.coalesce(full, day)


def to_date_text(c: str | Column) -> Column:
    """``yyyy-MM-dd`` (optionally followed by a time) to a date."""
    t = F.trim(col(c))
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}"), F.substring(t, 1, 10).try_cast(T.DateType()))


def utc_wall_clock(c: str | Column) -> Column:
    """An instant as its UTC wall-clock time, whatever the session zone."""
    return F.to_utc_timestamp(col(c), F.current_timezone()).cast(T.TimestampNTZType())
