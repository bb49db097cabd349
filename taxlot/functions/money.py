"""Money: implied-decimal fields, amounts on tax pages, ratios and tolerance flags."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A billed amount on a tax page: '$', digits, optional ',digits' groups, '.', digits.
AMOUNT_PATTERN = r"\$[0-9]+(,[0-9]+)*\.[0-9]+"


def implied_decimal(col: Column | str, scale: int, precision: int = 18) -> Column:
    """Digits with ``scale`` implied decimals as an exact ``decimal(precision, scale)``.

    NULL unless the text, without surrounding blanks, is one or more ASCII
    digits: '0000012345' at scale 2 is 123.45, at scale 4 it is 1.2345.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    if precision <= 18:
        # Up to 18 digits fit a long, which reads much faster than a decimal.
        digits = t.try_cast("long").try_cast(DecimalType(18, 0))
        value = (digits * F.lit(Decimal(1).scaleb(-scale))).try_cast(DecimalType(precision, scale))
    else:
        value = F.concat(t, F.lit(f"E-{scale}")).try_cast(DecimalType(precision, scale))
    return F.when(t.rlike(r"\A[0-9]+\z"), value)


def page_amount(body: Column | str, error: Column | str | None = None) -> Column:
    """The billed amount on a page: the first '$d,ddd.dd' match with '$' and commas removed.

    NULL when the body is NULL, nothing matches, or the request failed. A
    minus sign before '$' is not part of the amount and whole-dollar '$12'
    is skipped.
    """
    b = F.col(body) if isinstance(body, str) else body
    # Without a match this is '', which reads as no number.
    match = F.regexp_extract(b, AMOUNT_PATTERN, 0)
    amount = F.regexp_replace(match, r"[$,]", "").try_cast(DecimalType(18, 2))
    if error is None:
        return amount
    e = F.col(error) if isinstance(error, str) else error
    return F.when(e.isNull(), amount)


def page_failure(amount: Column | str, error: Column | str) -> Column:
    """Why a response has no amount: its error text, else 'no amount'; NULL with an amount."""
    a = F.col(amount) if isinstance(amount, str) else amount
    e = F.col(error) if isinstance(error, str) else error
    return F.when(a.isNull(), F.coalesce(e, F.lit("no amount")))


def is_amount_text(col: Column | str) -> Column:
    """True for unsigned digits with an optional fraction ('12', '12.50'); False for NULL,
    signs, commas, exponents, '.5' and '5.'. For amounts that arrive as text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), F.lit(False))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def outside_tolerance(expected: Column | str, observed: Column | str, pct: int = 10) -> Column:
    """True when both are known, observed is not 0 and they differ by more than ``pct`` percent.

    Computed exactly in decimals: |expected - observed| * 100 > pct * |observed|.
    """
    e = F.col(expected) if isinstance(expected, str) else expected
    o = F.col(observed) if isinstance(observed, str) else observed
    e = e.cast(DecimalType(30, 4))
    o = o.cast(DecimalType(30, 4))
    return (
        e.isNotNull()
        & o.isNotNull()
        & (o != 0)
        & (F.abs(e - o) * F.lit(100) > F.abs(o) * F.lit(pct))
    )


def verified_flag(expected: Column | str, observed: Column | str, pct: int = 10) -> Column:
    """'N' when the amounts disagree by more than ``pct`` percent, else 'Y' (unknowns included)."""
    return F.when(outside_tolerance(expected, observed, pct), F.lit("N")).otherwise(F.lit("Y"))
