"""Feature projections for the price models.

Every step is a single `withColumns` projection, so the whole feature table is
one fused codegen stage over the cleaned rows. None reads the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanecast.functions.columns import haversine_miles, safe_ratio

# The trailer types with their own indicator column, and the indicator suffixes.
EQUIPMENT_LEVELS = [("Dry Van", "dry_van"), ("Reefer", "reefer"), ("Flatbed", "flatbed")]
EQUIPMENT_UNKNOWN = "unknown"
EQUIPMENT_NULL_VALUE = "Unknown"
INDICATOR_NAMES = [f"equipment_{s}" for _, s in EQUIPMENT_LEVELS] + [f"equipment_{EQUIPMENT_UNKNOWN}"]

COORDINATES = ["pickup_lat", "pickup_lon", "delivery_lat", "delivery_lon"]

# Columns that are never model inputs even when numeric.
NON_FEATURE_COLUMNS = {"load_id", "posted_rate", "rate_per_mile", "pickup", "delivery", "equipment", "date"}


def calendar_features(df: DataFrame) -> DataFrame:
    d = F.col("date")
    return df.withColumns(
        {
            "day_of_week": F.weekday(d).cast("int"),
            "day_of_month": F.dayofmonth(d).cast("int"),
            "day_of_year": F.dayofyear(d).cast("int"),
        }
    )


def log_ratio_features(df: DataFrame) -> DataFrame:
    w = F.col("weight")
    return df.withColumns(
        {
            "log_distance": F.log1p(F.col("distance")),
            "log_weight": F.log1p(F.when(w < 0, F.lit(0.0)).otherwise(w)),
            "weight_distance_ratio": safe_ratio(F.abs(w), F.col("distance")),
        }
    )


def geo_features(df: DataFrame) -> DataFrame:
    """Coordinate differences and billed-versus-great-circle distance; skipped without all four coordinates."""
    if not all(c in df.columns for c in COORDINATES):
        return df
    lat = F.col("delivery_lat") - F.col("pickup_lat")
    lon = F.col("delivery_lon") - F.col("pickup_lon")
    h = haversine_miles(*COORDINATES)
    return df.withColumns(
        {
            "latitude_difference": lat,
            "longitude_difference": lon,
            "latitude_difference_abs": F.abs(lat),
            "longitude_difference_abs": F.abs(lon),
            "haversine_distance": h,
        }
    ).withColumns(
        {
            "distance_haversine_ratio": safe_ratio(F.col("distance"), F.col("haversine_distance")),
            "distance_haversine_difference": F.col("distance") - F.col("haversine_distance"),
        }
    )


def numeric_interactions(df: DataFrame) -> DataFrame:
    log_d = F.log1p(F.col("distance"))
    return df.withColumns(
        {
            "market_distance_interaction": F.col("market_index") * log_d,
            "weight_distance_interaction": F.abs(F.col("weight")) * log_d,
        }
    )


def equipment_indicators(df: DataFrame) -> DataFrame:
    """Null equipment becomes 'Unknown'; exact, case-sensitive indicators plus one for anything else."""
    eq = F.coalesce(F.col("equipment"), F.lit(EQUIPMENT_NULL_VALUE))
    known = F.lit(False)
    cols = {"equipment": eq}
    for value, suffix in EQUIPMENT_LEVELS:
        cols[f"equipment_{suffix}"] = (eq == value).cast("int")
        known = known | (eq == value)
    cols[f"equipment_{EQUIPMENT_UNKNOWN}"] = (~known).cast("int")
    return df.withColumns(cols)


def equipment_interactions(df: DataFrame, indicators: list[str] = INDICATOR_NAMES) -> DataFrame:
    """Each named indicator times log distance and times market index (the list is explicit, never discovered)."""
    log_d = F.log1p(F.col("distance"))
    cols = {}
    for ind in indicators:
        cols[f"{ind}_log_distance"] = F.col(ind) * log_d
        cols[f"{ind}_market_index"] = F.col(ind) * F.col("market_index")
    return df.withColumns(cols)


def build_features(df: DataFrame) -> DataFrame:
    """Calendar, log and ratio, geographic, interaction and equipment features, in that order."""
    out = calendar_features(df)
    out = log_ratio_features(out)
    out = geo_features(out)
    out = numeric_interactions(out)
    out = equipment_indicators(out)
    return equipment_interactions(out)


def model_feature_columns(df: DataFrame) -> list[str]:
    """Numeric columns in table order, without id, target, rate per mile, cities, equipment and date."""
    numeric = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, numeric) and f.name not in NON_FEATURE_COLUMNS]
