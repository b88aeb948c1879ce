"""Grade bands for pupil scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels and their inclusive score ranges; any other score, NULL included, is DEFAULT_BAND.
BANDS = (("good", 90, 100), ("you", 80, 89))
DEFAULT_BAND = "cha"
BAND_NAMES = ("good", "you", "cha")


def band(score: Column, bands=BANDS, default: str = DEFAULT_BAND) -> Column:
    expr = None
    for name, low, high in bands:
        cond = score.between(low, high)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(default)
