"""Numeric expressions: NaN handling and exact sums, means and rounding.

Nearly all readings have at most six decimal places.  They are summed as whole
numbers of millionths (64-bit integers), which keeps the hot loop in generated
code.  Finer readings are summed beside them as decimals, and both sums are added
before rounding.  So sums and means are exact and do not depend on the order of
rows.  Readings of ``LARGE`` or more are summed as doubles, which state them no
more finely than that.  Infinite readings count as missing, like NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal places kept from each reading.
MICRO_PLACES = 6
MICRO = 10**MICRO_PLACES

# Readings below this are summed in millionths, in two parts of which the lower has this many bits.
MICRO_LIMIT = 10**6
LOW_BITS = 20
# Readings from here on are summed as doubles; ten billion smaller ones fit a decimal total.
LARGE = 1e10
# Type of exact readings and totals in whole units.
EXACT_TYPE = DecimalType(38, 18)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so aggregates ignore it like a missing reading."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def usable(c: Column | str) -> Column:
    """A reading, or null if it is missing, NaN or infinite."""
    c = nan_to_null(c)
    return F.when(F.abs(c) < float("inf"), c)


def _millionths(c: Column) -> tuple[Column, Column]:
    """A reading in millionths, rounded, and whether that states it exactly."""
    rounded = F.round(c * F.lit(float(MICRO)))
    return rounded, (F.abs(c) < MICRO_LIMIT) & (rounded / F.lit(float(MICRO)) == c)


def micro_units(c: Column | str) -> Column:
    """A reading as a whole number of millionths; null if that does not state it exactly."""
    rounded, is_exact = _millionths(usable(c))
    return F.when(is_exact, rounded).cast("long")


def fine_part(c: Column | str) -> Column:
    """A reading below ``LARGE`` that ``micro_units`` leaves out, as a decimal; null for all others."""
    c = nan_to_null(c)
    return F.when(~_millionths(c)[1] & (F.abs(c) < LARGE), c).cast(EXACT_TYPE)


def exact(c: Column | str) -> Column:
    """A reading below ``LARGE`` as an exact decimal; others give null."""
    c = nan_to_null(c)
    return F.when(F.abs(c) < LARGE, c).cast(EXACT_TYPE)


def reading_totals(c: Column | str) -> list[Column]:
    """Aggregates of readings: ``total`` in millionths, ``fine``, ``large`` and the number ``n_values``.

    The total is summed in two parts, so it never leaves 64 bits on the way.  One that
    would is handed to the decimals of ``fine``.
    """
    c = nan_to_null(c)
    micro, size = micro_units(c), 2**LOW_BITS
    high = F.sum(F.shiftright(micro, LOW_BITS))
    low = F.sum(micro.bitwiseAND(F.lit(size - 1)))
    fits = (F.abs(high) < 2**40) & (low < 2**60)
    fine = F.sum(fine_part(c))
    whole = (high.cast(DecimalType(28, 0)) * size + low).cast(DecimalType(38, 0))
    moved = (whole / F.lit(MICRO)).cast(EXACT_TYPE)
    return [
        F.when(fits, high * size + low).alias("total"),
        F.when(~fits, F.coalesce(fine + moved, moved)).otherwise(fine).cast(EXACT_TYPE).alias("fine"),
        F.sum(F.when((F.abs(c) >= LARGE) & (F.abs(c) < float("inf")), c)).alias("large"),
        F.count(usable(c)).alias("n_values"),
    ]


def exact_total(total: str, fine: str) -> Column:
    """The sum of both parts (column names) in whole units; null if there is neither."""
    whole = (F.col(total).cast(DecimalType(38, 0)) / F.lit(MICRO)).cast(EXACT_TYPE)
    return F.coalesce(whole + F.col(fine), whole, F.col(fine)).cast(EXACT_TYPE)


def double_total(total: str = "total", fine: str = "fine", large: str = "large") -> Column:
    """The sum of all three parts as a double; null if there is none."""
    small = exact_total(total, fine).cast("double")
    return F.coalesce(small + F.col(large), small, F.col(large))


def _check_places(places: int) -> int:
    if not isinstance(places, int) or not 0 <= places <= MICRO_PLACES:
        raise ValueError(f"places must be an integer from 0 to {MICRO_PLACES}")
    return 10 ** (MICRO_PLACES - places)


def rounded_total(total: str, places: int, fine: str | None = None, large: str | None = None) -> Column:
    """A total in millionths, plus those of ``fine`` and ``large`` readings, rounded to ``places`` with ties away from zero."""
    unit = _check_places(places)
    q = F.expr(f"(2 * abs({total}) + {unit}) div {2 * unit}")
    value = (F.signum(F.col(total)) * q).cast("double") / F.lit(float(10**places))
    if fine is None:
        return value
    value = F.when(F.col(fine).isNull(), value).otherwise(round_half_up(exact_total(total, fine), places))
    if large is None:
        return value
    return F.when(F.col(large).isNull(), value).otherwise(F.round(double_total(total, fine, large), places))


def rounded_mean(total: str, count: str, places: int, fine: str | None = None, large: str | None = None) -> Column:
    """The mean of readings summed like in ``rounded_total``, rounded to ``places`` with ties away from zero.

    Null when ``count`` is zero (a bucket with no valid reading).
    """
    unit = _check_places(places)
    q = F.expr(f"(2 * abs({total}) + {unit} * {count}) div (2 * {unit} * {count})")
    value = F.when(F.col(count) > 0, (F.signum(F.col(total)) * q).cast("double") / F.lit(float(10**places)))
    if fine is None:
        return value
    mean = F.when(F.col(count) > 0, exact_total(total, fine) / F.col(count))
    value = F.when(F.col(fine).isNull(), value).otherwise(round_half_up(mean, places))
    if large is None:
        return value
    return F.when(F.col(large).isNull(), value).otherwise(F.round(double_total(total, fine, large) / F.col(count), places))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round a decimal to ``places`` with ties away from zero, as a double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, places).cast("double")
