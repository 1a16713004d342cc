"""Column helpers shared by the jobs.

All of them return ``Column`` expressions built from Spark's own functions, so
they stay inside whole-stage code generation. Text is read as numbers with
``try_cast`` (bad text becomes null), divisions use ``try_divide`` (division
by zero becomes null) and conditional counts keep SQL's three-valued logic
where the statistic needs it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Play types that sort first among plays at the same second.
SHOT_OR_GOAL = ("Shot", "Goal")

# Penalty length in minutes by penalty_type text; any other value is 0.
PENALTY_MINUTES = {"Minor": 2, "Major": 4, "1": 2}


# Text that reads as a number: no exponent, no words such as NaN, no suffix.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def num(c: str | Column) -> Column:
    """Plain decimal text read as a double after trimming; anything else is null."""
    text = F.trim(col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def whole(c: str | Column) -> Column:
    """Text read as a whole number (through double); unreadable or too large is null."""
    return num(c).try_cast("int")


def div(a: Column, b: Column) -> Column:
    """Division where a zero or null divisor gives null."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def round2(c: Column) -> Column:
    """Two-place rounding with halves to even on the double (``rint``)."""
    return F.rint(c * 100) / 100


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; null tests count as false."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def strict_count(cond: Column) -> Column:
    """Rows where ``cond`` is true, null when any row's test is unknown.

    This is the sum of a three-valued logical column: one null poisons the
    whole group, as a statistic over an unknown value is unknown.
    """
    return (F.when(F.max(cond.isNull().cast("int")) == 1, F.lit(None))
            .otherwise(F.sum(F.when(cond, 1).otherwise(0)))).cast("bigint")


def kept_type(c: str | Column = "play_type") -> Column:
    """Plays with a real type: not null and not the empty string."""
    c = col(c)
    return c.isNotNull() & (c != "")


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; a null part is written NA.

    Inner and trailing spaces are kept as given.
    """
    return F.concat_ws(" ", F.coalesce(first, F.lit("NA")),
                       F.coalesce(last, F.lit("NA")))


def first_match(arr: str | Column, pred) -> Column:
    """First element of an array of structs matching ``pred``, else null."""
    return F.try_element_at(F.filter(col(arr), pred), F.lit(1))


def penalty_minutes(ptype: str | Column, mapping: dict[str, int] | None = None) -> Column:
    """Penalty length in minutes by type text (``PENALTY_MINUTES`` by default)."""
    ptype = col(ptype)
    expr = None
    for text, minutes in (PENALTY_MINUTES if mapping is None else mapping).items():
        expr = (F.when(ptype == text, minutes) if expr is None
                else expr.when(ptype == text, minutes))
    return expr.otherwise(0).cast("int")


def opponent(team: Column, home: Column, away: Column) -> Column:
    """The other team of the game: home when ``team`` is away, else away.

    A null team stays null.
    """
    return (F.when(team.isNull(), F.lit(None))
            .when(team == away, home)
            .otherwise(away))


def ensure_columns(df: DataFrame, schema) -> DataFrame:
    """Add every field of ``schema`` missing from ``df`` as a typed null.

    For tables that arrive already flat (CSV exports, older play tables), so
    code that reads a fixed set of columns sees null where a source left a
    column out, as the explicit schema does for nested documents.
    """
    have = {c.lower() for c in df.columns}
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields
               if f.name.lower() not in have}
    return df.withColumns(missing) if missing else df
