"""City lookup for venue geo-enrichment and dashboard map positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.keys import normalize_key
from crease.sources.tables import literal_table

# Known feed cities keyed by trimmed lower-cased name:
# (city, country, flag code, latitude, longitude, map x, map y).
CITIES = [
    ("london", "England", "gb", 51.5074, -0.1278, 120, 80),
    ("chelmsford", "England", "gb", 51.7356, 0.4685, 140, 90),
    ("bristol", "England", "gb", 51.4545, -2.5879, 115, 95),
    ("brighton", "England", "gb", 50.8225, -0.1372, 130, 95),
    ("leeds", "England", "gb", 53.8008, -1.5491, 125, 70),
    ("nottingham", "England", "gb", 52.9548, -1.1581, 135, 75),
    ("stockholm", "Sweden", "se", 59.3293, 18.0686, 160, 60),
    ("kerava", "Finland", "fi", 60.4034, 25.1018, 175, 55),
    ("hyderabad", "India", "in", 17.3850, 78.4867, 290, 150),
    ("bengaluru", "India", "in", 12.9716, 77.5946, 280, 170),
    ("hubli", "India", "in", 15.3647, 75.1240, 270, 165),
    ("puducherry", "India", "in", 11.9416, 79.8083, 285, 175),
    ("mumbai", "India", "in", 18.9750, 72.8258, 280, 160),
    ("galle", "Sri Lanka", "lk", 6.0535, 80.2210, 282, 190),
    ("north sound", "Antigua", "ag", 17.1189, -61.7617, 70, 135),
    ("kingston", "Jamaica", "jm", 17.9716, -76.7936, 60, 140),
    ("centurion", "South Africa", "za", -25.8640, 28.1953, 210, 220),
    ("melbourne", "Australia", "au", -37.8136, 144.9631, 420, 240),
]

# Values for a city the lookup does not know, or a NULL city.
UNKNOWN = ("Unknown", "un", 0.0, 0.0, 250, 150)

# A London venue whose name contains "oval" (any case) sits here on the map.
LONDON_OVAL_POSITION = (125, 85)

CITY_SCHEMA = T.StructType([
    T.StructField("city_key", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("flag_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("map_x", T.IntegerType()),
    T.StructField("map_y", T.IntegerType()),
])


def city_lookup(spark: SparkSession) -> DataFrame:
    """The lookup as a DataFrame; it has a fixed 18 rows, so it is safe to broadcast."""
    return literal_table(spark, CITIES, CITY_SCHEMA)


def geo_enrich(venues: DataFrame, cities: DataFrame | None = None,
               city_col: str = "city", venue_col: str = "venue_name") -> DataFrame:
    """Add country, flag_code, latitude, longitude, map_x and map_y.

    The key is the trimmed lower-cased city; unknown cities get the defaults.
    A London venue whose name contains "oval" gets its own map position.
    """
    cities = cities if cities is not None else city_lookup(venues.sparkSession)
    keyed = venues.withColumn("_city_key", normalize_key(city_col))
    joined = keyed.join(F.broadcast(cities), keyed["_city_key"] == cities["city_key"], "left")
    country, flag, lat, lon, x, y = UNKNOWN
    oval: Column = (F.col("_city_key") == "london") & F.lower(F.col(venue_col)).contains("oval")
    out_cols = [c for c in venues.columns]
    return joined.select(
        *[keyed[c] for c in out_cols],
        F.coalesce(F.col("country"), F.lit(country)).alias("country"),
        F.coalesce(F.col("flag_code"), F.lit(flag)).alias("flag_code"),
        F.coalesce(F.col("latitude"), F.lit(lat)).alias("latitude"),
        F.coalesce(F.col("longitude"), F.lit(lon)).alias("longitude"),
        F.when(oval, F.lit(LONDON_OVAL_POSITION[0]))
         .otherwise(F.coalesce(F.col("map_x"), F.lit(x))).alias("map_x"),
        F.when(oval, F.lit(LONDON_OVAL_POSITION[1]))
         .otherwise(F.coalesce(F.col("map_y"), F.lit(y))).alias("map_y"),
    )
