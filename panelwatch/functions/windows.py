"""The window specs every per-series operator uses.

All sequential operators share one partitioning (``series_id``) and one order
(``ts`` plus explicit tie-breaks), so Catalyst plans one exchange and one sort
for a whole chain of window expressions.
"""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec


def by_series(*extra: str) -> WindowSpec:
    """Unordered window over one series (plus optional extra keys)."""
    return Window.partitionBy("series_id", *extra)


def series_order(*order, extra: tuple[str, ...] = ()) -> WindowSpec:
    """Window over one series in time order (``ts`` unless ``order`` is given)."""
    return Window.partitionBy("series_id", *extra).orderBy(*(order or ("ts",)))
