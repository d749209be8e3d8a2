"""Parsing and period expressions for extract texts.

Values arrive as text. Monthly figures are read leniently (an optional minus, digits and an
optional fraction), annual figures strictly as integers; anything else becomes NULL rather than
failing the job. Spark's own numeric cast is looser (it accepts ``NaN``, ``inf`` or ``12d``), so
every parse is guarded by an explicit pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeflow.constants import ANNUAL_MONTH, SEASONS

DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_TEXT = r"^-?[0-9]+\z"
DIGITS_TEXT = r"^[0-9]+\z"
YEAR_TEXT = r"^[0-9]{4}\z"

ALL_MONTHS_MASK = (1 << 12) - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_number(text) -> Column:
    """Monthly value text as a double: ``'12.7'`` gives 12.7, junk or NULL gives NULL."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def annual_integer(text) -> Column:
    """Annual value text as a bigint: only an optional minus and digits, else NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def valid_year(text) -> Column:
    """True when the year text is exactly four digits."""
    return F.coalesce(_col(text).rlike(YEAR_TEXT), F.lit(False))


def valid_month(text, last: int = ANNUAL_MONTH) -> Column:
    """True when the month text is digits with a value from 1 to ``last``."""
    t = _col(text)
    m = F.when(t.rlike(DIGITS_TEXT), t.try_cast("bigint"))
    return F.coalesce(m.between(1, last), F.lit(False))


def period_date(year, month) -> Column:
    """31 December for the annual figure, else the first of the month.

    Callers must have checked the period; the ``when`` keeps ``make_date`` away from months it
    would reject under ANSI mode.
    """
    y, m = _col(year), _col(month)
    return (
        F.when(m == ANNUAL_MONTH, F.make_date(y, F.lit(12), F.lit(31)))
        .when(m.between(1, 12), F.make_date(y, m, F.lit(1)))
    )


def month_bit(month) -> Column:
    """Bit ``m - 1`` for months 1 to 12 (as bigint), NULL otherwise.

    ``bit_or`` of these bits over a series is the set of months it holds, so gap and season
    rules become mask tests inside one partial aggregation.
    """
    m = _col(month)
    shift = F.call_function("shiftleft", F.lit(1).cast("bigint"), (m - 1).cast("int"))
    return F.when(m.between(1, 12), shift)


def is_contiguous_mask(mask) -> Column:
    """True when the mask is months 1..n for some n >= 1 (i.e. ``2**n - 1``)."""
    k = _col(mask)
    return (k > 0) & (k.bitwiseAND(k + 1) == 0)


def full_mask(mask) -> Column:
    """True when the mask holds all twelve months."""
    return _col(mask) == ALL_MONTHS_MASK


def _bits(months) -> int:
    return sum(1 << (m - 1) for m in months)


def season_of(month, mask) -> Column:
    """The season of ``month`` when its series mask holds all months of that season, else NULL."""
    m, k = _col(month), _col(mask)
    expr = None
    for name, months in SEASONS:
        bits = _bits(months)
        cond = m.isin(*months) & (k.bitwiseAND(F.lit(bits)) == bits)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
