"""Column expressions shared by the shop and credit analyses.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation and never calls back
into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` label of a timestamp; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def monday_week_label(ts: Column | str) -> Column:
    """``YYYY-WW`` label where weeks start on Monday and days before the
    year's first Monday are week 00 (so a week spanning New Year splits in
    two).  This is not the ISO week: WW = (day_of_year + 6 - weekday) div 7
    with weekday 0 = Monday."""
    d = _col(ts)
    week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), week))


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the date of ``ts``."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, F.weekday(d))


def elapsed_days(later: Column | str, earlier: Column | str) -> Column:
    """Whole days between two ``timestamp_ntz`` values, truncated toward zero
    (23:00 to 01:00 next day is 0; -0.5 days is 0).  Works on the exact
    interval, so no time zone or daylight-saving rule is involved."""
    return F.extract(F.lit("DAY"), _col(later) - _col(earlier)).cast("long")


def interval_micros(later: Column | str, earlier: Column | str) -> Column:
    """Exact microseconds between two ``timestamp_ntz`` values."""
    diff = _col(later) - _col(earlier)
    return (
        F.extract(F.lit("DAY"), diff).cast("long") * MICROS_PER_DAY
        + F.extract(F.lit("HOUR"), diff).cast("long") * MICROS_PER_HOUR
        + F.extract(F.lit("MINUTE"), diff).cast("long") * 60_000_000
        + (F.extract(F.lit("SECOND"), diff) * 1_000_000).cast("long")
    )


def _sign(x: Column) -> Column:
    return F.when(x < 0, F.lit(-1)).otherwise(F.lit(1))


def floor_div(n: Column, d: Column) -> Column:
    """Floor division of non-negative longs (``n div d``), exact over the
    whole long range: the exact multiple ``n - n % d`` is divided as a
    decimal, so no floating-point rounding is involved."""
    return ((n - n % d).cast("decimal(38,0)") / d.cast("decimal(38,0)")).cast("long")


def round_ratio_half_up(num: Column, den: Column, scale: int = 100) -> Column:
    """``num / den`` rounded to the nearest multiple of ``1/scale`` with exact
    halves away from zero, computed on integers so the result never depends
    on floating-point error.  NULL when ``den`` is 0 or NULL."""
    n = num.cast("long") * scale
    d = den.cast("long")
    q = floor_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    out = (_sign(n) * _sign(d) * q).cast("double") / scale
    return F.when(d.isNotNull() & (d != 0) & n.isNotNull(), out)


def round_ratio_half_even(num: Column, den: Column, scale: int = 100) -> Column:
    """``num / den`` rounded to the nearest multiple of ``1/scale`` with exact
    halves to the even digit (1/32 as a percentage gives 3.12)."""
    n = F.abs(num.cast("long") * scale)
    d = F.abs(den.cast("long"))
    q = floor_div(n, d)
    r = n - q * d
    up = (r * 2 > d) | ((r * 2 == d) & (q % 2 == 1))
    q = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    out = (_sign(num) * _sign(den) * q).cast("double") / scale
    return F.when(d.isNotNull() & (d != 0) & n.isNotNull(), out)


def percent_half_up(part: Column, whole: Column) -> Column:
    """100 * part / whole, two decimals, halves away from zero."""
    return round_ratio_half_up(part * 100, whole)


def percent_half_even(part: Column, whole: Column) -> Column:
    """100 * part / whole, two decimals, halves to even."""
    return round_ratio_half_even(part * 100, whole)


def cents(amount: Column | str) -> Column:
    """Exact number of cents of a ``decimal(p,2)`` amount, as a long."""
    return (_col(amount) * 100).cast("long")


def mean_of_cents(total_cents: Column, n: Column) -> Column:
    """Correctly rounded double of ``total_cents / (100 * n)``: the exact mean
    of amounts with two decimals; NULL when ``n`` is 0."""
    return F.try_divide(total_cents.cast("double"), n.cast("double") * 100.0)


def exact_mean(amount: Column | str) -> Column:
    """Aggregate: exact mean of a two-decimal amount column as a double.

    Sums cents as a long (exact, order independent) and divides once."""
    c = _col(amount)
    return mean_of_cents(F.sum(cents(c)), F.count(c))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function as a column expression.

    Uses Hart's (1968) double-precision rational approximation as given by
    West, "Better approximations to cumulative normal functions" (2005),
    accurate to about 1e-14; neither Spark nor DuckDB has ``erf``."""
    a = F.abs(x)
    e = F.exp(-(a * a) / 2)
    num = F.lit(3.52624965998911e-02)
    for c in (0.700383064443688, 6.37396220353165, 33.912866078383,
              112.079291497871, 221.213596169931, 220.206867912376):
        num = num * a + c
    den = F.lit(8.83883476483184e-02)
    for c in (1.75566716318264, 16.064177579207, 86.7807322029461,
              296.564248779674, 637.333633378831, 793.826512519948,
              440.413735824752):
        den = den * a + c
    near = e * num / den
    frac = a + 0.65
    for c in (4.0, 3.0, 2.0, 1.0):
        frac = a + c / frac
    far = e / frac / 2.506628274631
    tail = F.when(a > 37, F.lit(0.0)).when(a < 7.07106781186547, near).otherwise(far)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x > 0, 1 - tail).otherwise(tail)


def clean_lower(c: Column | str) -> Column:
    """Status-style normalisation: surrounding white space (tabs and line breaks too) removed, lower case."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
