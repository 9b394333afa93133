"""US air quality index as native Spark expressions.

A pollutant's sub-index is a linear interpolation inside the band that holds
its concentration; the index is the largest sub-index. Bands have gaps (12.05
of pm2_5 lies in none) and concentrations are used in the units they are
stored in, so a value between bands, below zero or above the top band has no
sub-index. An extreme day can therefore score lower than a bad one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US EPA breakpoints (C_low, C_high, I_low, I_high), both ends inclusive,
# lowest band first. o3 has five bands, the others seven.
BREAKPOINTS: dict[str, list[tuple[float, float, int, int]]] = {
    "pm2_5": [(0.0, 12.0, 0, 50), (12.1, 35.4, 51, 100), (35.5, 55.4, 101, 150), (55.5, 150.4, 151, 200), (150.5, 250.4, 201, 300), (250.5, 350.4, 301, 400), (350.5, 500.4, 401, 500)],
    "pm10": [(0, 54, 0, 50), (55, 154, 51, 100), (155, 254, 101, 150), (255, 354, 151, 200), (355, 424, 201, 300), (425, 504, 301, 400), (505, 604, 401, 500)],
    "o3": [(0.000, 0.054, 0, 50), (0.055, 0.070, 51, 100), (0.071, 0.085, 101, 150), (0.086, 0.105, 151, 200), (0.106, 0.200, 201, 300)],
    "no2": [(0, 53, 0, 50), (54, 100, 51, 100), (101, 360, 101, 150), (361, 649, 151, 200), (650, 1249, 201, 300), (1250, 1649, 301, 400), (1650, 2049, 401, 500)],
    "so2": [(0, 35, 0, 50), (36, 75, 51, 100), (76, 185, 101, 150), (186, 304, 151, 200), (305, 604, 201, 300), (605, 804, 301, 400), (805, 1004, 401, 500)],
    "co": [(0.0, 4.4, 0, 50), (4.5, 9.4, 51, 100), (9.5, 12.4, 101, 150), (12.5, 15.4, 151, 200), (15.5, 30.4, 201, 300), (30.5, 40.4, 301, 400), (40.5, 50.4, 401, 500)],
}

# Pollutants that are rated, in the order their sub-indices are reported.
RATED_POLLUTANTS = ["pm2_5", "pm10", "o3", "no2", "so2", "co"]

# Upper limits of the index bands used to bucket daily values (band 8 is above the last).
INDEX_BAND_LIMITS = [50, 100, 150, 200, 300, 400, 500]


def _lit(x: float) -> Column:
    return F.lit(float(x))


def band_number(c: Column, pollutant: str, bands=None) -> Column:
    """Band 1..n (lowest first) whose inclusive range holds ``c``; null if none."""
    bands = bands or BREAKPOINTS[pollutant]
    expr = None
    for i, (c_lo, c_hi, _, _) in enumerate(bands, start=1):
        cond = (c >= _lit(c_lo)) & (c <= _lit(c_hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def sub_index(c: Column, pollutant: str, bands=None) -> Column:
    """Unrounded sub-index ((I_hi - I_lo) / (C_hi - C_lo)) * (c - C_lo) + I_lo; null outside every band."""
    bands = bands or BREAKPOINTS[pollutant]
    expr = None
    for c_lo, c_hi, i_lo, i_hi in bands:
        cond = (c >= _lit(c_lo)) & (c <= _lit(c_hi))
        value = ((_lit(i_hi) - _lit(i_lo)) / (_lit(c_hi) - _lit(c_lo))) * (c - _lit(c_lo)) + _lit(i_lo)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(None).cast("double"))


def us_aqi(columns: dict[str, Column] | None = None, bands=None) -> Column:
    """Largest non-null sub-index of the six rated pollutants; null when none has one.

    ``columns`` maps pollutant name to the column holding its concentration
    (defaults to the columns of the same name). ``nh3`` and the provider's own
    ``aqi`` never count.
    """
    columns = columns or {p: F.col(p) for p in RATED_POLLUTANTS}
    bands = bands or BREAKPOINTS
    subs = [sub_index(columns[p], p, bands[p]) for p in RATED_POLLUTANTS]
    # greatest() skips nulls and is null only when every argument is null.
    return F.greatest(*subs)


def index_band(aqi: Column) -> Column:
    """Index band 1..8: 1 up to 50, 2 up to 100, ... 7 up to 500, 8 above."""
    expr = None
    for i, hi in enumerate(INDEX_BAND_LIMITS, start=1):
        cond = aqi <= F.lit(float(hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.when(aqi.isNotNull(), F.lit(len(INDEX_BAND_LIMITS) + 1)).otherwise(
        F.lit(None).cast("int")
    )
