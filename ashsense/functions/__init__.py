"""Column expressions: time arithmetic, spec parsing, mass balance, Box-Cox, safe statistics."""

from .columns import (
    boxcox,
    floor_to,
    format_lag_window,
    guarded_corr,
    mass_balance,
    micros,
    nan_to_null,
    parse_feature_name,
    parse_lag_window,
    parse_timestamp,
    seconds_between,
    strip_mean_suffix,
    yield_from_loi,
)

__all__ = [
    "boxcox",
    "floor_to",
    "format_lag_window",
    "guarded_corr",
    "mass_balance",
    "micros",
    "nan_to_null",
    "parse_feature_name",
    "parse_lag_window",
    "parse_timestamp",
    "seconds_between",
    "strip_mean_suffix",
    "yield_from_loi",
]
