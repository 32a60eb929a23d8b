"""Null-aware column expressions.

Missing values follow one rule everywhere: NaN is missing, comparisons with a
missing value give a 0 flag, and clipping keeps a missing value missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in statute miles used by the great-circle distance.
EARTH_RADIUS_MILES = 3958.7613

DATE_TEXT_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """`yyyy-MM-dd` text naming a real calendar day as a date; anything else is null."""
    c = col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), c.try_cast("date"))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, infinities included, are unchanged."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def finite(c: str | Column) -> Column:
    """The value when it is a finite number, else null."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is unknown."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def clip_below(c: str | Column, low: float) -> Column:
    """max(c, low) that keeps null as null (unlike `greatest`)."""
    c = col(c)
    return F.when(c < low, F.lit(float(low))).otherwise(c)


def floor_prediction(c: str | Column) -> Column:
    """Prices below one dollar are raised to one; a null price stays null."""
    return clip_below(c, 1.0)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, null when the denominator is zero or either side is null."""
    d = col(denominator)
    return F.when(d != 0, col(numerator) / d)


def haversine_miles(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle miles between two points given in degrees; null if any coordinate is null."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dlat = p2 - p1
    dlon = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a < 0, F.lit(0.0)).when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))


# Right-closed distance bands in miles: (0, 200], (200, 500], ..., above 2000.
DISTANCE_BANDS = [
    (200.0, "<=200"),
    (500.0, "201-500"),
    (1000.0, "501-1000"),
    (1500.0, "1001-1500"),
    (2000.0, "1501-2000"),
]
DISTANCE_TOP_LABEL = ">2000"
DISTANCE_TOP_LABEL_EXPLORE = "2000+"

# Right-closed weight bands in pounds: up to 10k (negatives included), ..., above 40k.
WEIGHT_BANDS = [
    (10000.0, "<=10k"),
    (20000.0, "10k-20k"),
    (30000.0, "20k-30k"),
    (40000.0, "30k-40k"),
]
WEIGHT_TOP_LABEL = ">40k"


def distance_band(c: str | Column, top_label: str = DISTANCE_TOP_LABEL) -> Column:
    """Label of the right-closed distance band; null for a distance <= 0 or missing."""
    c = nan_to_null(c)
    expr = F.when(c <= 0, F.lit(None).cast("string"))
    for upper, label in DISTANCE_BANDS:
        expr = expr.when(c <= upper, F.lit(label))
    return expr.when(c > DISTANCE_BANDS[-1][0], F.lit(top_label))


def distance_band_order(c: str | Column) -> Column:
    """Ordinal 1..6 of the distance band, for sorting band labels."""
    c = nan_to_null(c)
    expr = F.when(c <= 0, F.lit(None).cast("int"))
    for i, (upper, _) in enumerate(DISTANCE_BANDS, start=1):
        expr = expr.when(c <= upper, F.lit(i))
    return expr.when(c > DISTANCE_BANDS[-1][0], F.lit(len(DISTANCE_BANDS) + 1))


def weight_band(c: str | Column) -> Column:
    """Label of the right-closed weight band; negatives fall in the lowest band, null stays null."""
    c = nan_to_null(c)
    expr = None
    for upper, label in WEIGHT_BANDS:
        expr = F.when(c <= upper, F.lit(label)) if expr is None else expr.when(c <= upper, F.lit(label))
    return expr.when(c > WEIGHT_BANDS[-1][0], F.lit(WEIGHT_TOP_LABEL))


# English day names, Monday first, as used for weekday dimensions.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_index(d: str | Column) -> Column:
    """Monday = 0 through Sunday = 6."""
    return F.weekday(col(d))


def weekday_name(d: str | Column) -> Column:
    return F.date_format(col(d), "EEEE")
