"""Column expressions shared by the operators. All are Spark built-ins, so they
stay inside whole-stage code generation and are safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent, nothing else.
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(text: str | Column) -> Column:
    """Parse text to DOUBLE when it is a plain decimal number, else NULL.

    Missing-value markers such as ``.``, ``ND`` or ``1,234.5`` become NULL
    instead of failing the job.
    """
    t = col(text)
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), _try_cast(t, "double"))


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def try_date(text: str | Column) -> Column:
    """ISO text to DATE, NULL when it is not a valid date."""
    return _try_cast(col(text), "date")


def ratio_change_pct(num: str | Column, den: str | Column) -> Column:
    """``(num / den - 1) * 100``; NULL on a NULL operand or a zero divisor."""
    return (F.try_divide(col(num), col(den)) - F.lit(1.0)) * F.lit(100.0)


def max_reference_line(ref_lines: str | Column) -> Column:
    """Largest number among pipe-separated tokens; a bad token counts as 0, no list gives 0."""
    tokens = F.split(F.coalesce(col(ref_lines), F.lit("")), r"\|")
    values = F.transform(tokens, lambda t: F.coalesce(plain_number(F.trim(t)), F.lit(0.0)))
    return F.coalesce(F.array_max(values), F.lit(0.0))


def ordering_key(date: str | Column, position: str | Column) -> Column:
    """One BIGINT ordering (date, position) lexicographically, for primitive max_by buffers."""
    return F.shiftleft(F.unix_date(col(date)).cast("long"), 32) + col(position).cast("long")
