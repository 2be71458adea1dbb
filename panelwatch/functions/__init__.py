"""Column expressions and window specs shared by the operators."""

from panelwatch.functions.columns import (
    clean_token, flag, hour_of, hours_between, iso_z, nan_to_null,
)
from panelwatch.functions.windows import by_series, series_order

__all__ = [
    "clean_token", "flag", "hour_of", "hours_between", "iso_z", "nan_to_null",
    "by_series", "series_order",
]
