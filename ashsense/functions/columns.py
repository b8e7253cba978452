"""Scalar column expressions used across the library.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, NULL included, are unchanged."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp (zone-independent)."""
    return F.unix_micros(col(ts).cast("timestamp"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Fractional seconds from ``start`` to ``end``."""
    return (micros(end) - micros(start)) / F.lit(float(MICROS))


def parse_timestamp(c: str | Column, fmt: str | None = None, coerce: bool = False) -> Column:
    """Text to timestamp.  With ``coerce`` unreadable text gives NULL instead of an error."""
    x = col(c)
    if coerce:
        return F.try_to_timestamp(x, F.lit(fmt)) if fmt else F.try_to_timestamp(x)
    return F.to_timestamp(x, fmt) if fmt else F.to_timestamp(x)


def parse_lag_window(c: str | Column) -> tuple[Column, Column]:
    """``'96_54'`` to (lag rows, window in 10 s steps) as integers."""
    parts = F.split(col(c), "_")
    return parts.getItem(0).try_cast("int"), parts.getItem(1).try_cast("int")


def format_lag_window(lag: str | Column, window_steps: str | Column) -> Column:
    """(lag rows, window steps) to the ``LAG_WINDOW`` text of a lag spec."""
    return F.concat_ws("_", col(lag).cast("string"), col(window_steps).cast("string"))


def parse_feature_name(c: str | Column) -> tuple[Column, Column]:
    """Split a spec feature at its last underscore into (sensor name, aggregate)."""
    x = col(c)
    return F.regexp_extract(x, r"^(.*)_([^_]*)$", 1), F.regexp_extract(x, r"^(.*)_([^_]*)$", 2)


def strip_mean_suffix(c: str | Column) -> Column:
    """Drop a trailing ``_mean`` (a regular expression, as spec readers expect)."""
    return F.regexp_replace(col(c), "_mean$", "")


def mass_balance(feed: str | Column, yield_: str | Column, p_loi: str | Column, c_loi: str | Column) -> dict[str, Column]:
    """Split feed into product and carbon, and each into good and bad parts.

    Yield and LOI are fractions.  Nulls propagate, so the balance laws
    ``product + carbon = feed`` and so on hold wherever the outputs exist.
    """
    feed, yield_, p_loi, c_loi = col(feed), col(yield_), col(p_loi), col(c_loi)
    product = yield_ * feed
    carbon = feed - product
    return {
        "product": product,
        "carbon": carbon,
        "good_product": product * (F.lit(1.0) - p_loi),
        "bad_product": product * p_loi,
        "good_carbon": carbon * (F.lit(1.0) - c_loi),
        "bad_carbon": carbon * c_loi,
    }


def yield_from_loi(c_loi: str | Column, f_loi: str | Column, p_loi: str | Column) -> Column:
    """Yield implied by carbon, feed and product LOI; NULL when carbon equals product LOI."""
    c, f, p = col(c_loi), col(f_loi), col(p_loi)
    return F.try_divide(c - f, c - p)


def boxcox(c: str | Column, lam: float | Column) -> Column:
    """Box-Cox transform ``(x^lam - 1) / lam``, or ``ln x`` at lambda 0; NULL for x <= 0."""
    x = col(c)
    pos = x > 0
    if isinstance(lam, (int, float)):
        if lam == 0:
            return F.when(pos, F.log(x))
        return F.when(pos, F.expm1(F.lit(float(lam)) * F.log(x)) / F.lit(float(lam)))
    return F.when(pos, F.when(lam == 0, F.log(x)).otherwise(F.expm1(lam * F.log(x)) / lam))


def guarded_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over pairs where both are present; NULL when undefined.

    Unlike ``corr`` this never divides by zero on a constant column.
    """
    x, y = col(x), col(y)
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    denom = F.sqrt(sxx * syy)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), F.try_divide(sxy, denom))


def floor_to(ts: str | Column, step_s: int) -> Column:
    """Timestamp rounded down to a multiple of ``step_s`` epoch seconds."""
    step = step_s * MICROS
    return F.timestamp_micros(F.floor(micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def percent_as_fraction(x: str) -> Column:
    """A lab value above 1 was entered as a percent: divide it by 100, once."""
    return F.when(F.col(x) > 1, F.col(x) / 100).otherwise(F.col(x))
