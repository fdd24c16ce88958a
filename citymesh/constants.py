"""Fixed values of the domain: modes, measures, ranges and keyword rules."""

from __future__ import annotations

# The four trip feeds, in the order facts tables are stacked.
MODES = ("yellow", "green", "fhv", "hvfhv")

# Modes in alphabetical order, the order of the wide {metric}_{mode} columns.
MODES_SORTED = ("fhv", "green", "hvfhv", "yellow")

# Trip measures kept by harmonisation; a negative value in any of them
# makes a trip unclean.
MEASURES = (
    "trip_distance",
    "fare_amount",
    "total_amount",
    "passenger_count",
    "trip_time",
    "base_passenger_fare",
    "tolls",
    "tips",
    "driver_pay",
    "congestion_surcharge",
    "cbd_congestion_fee",
)

# Measures averaged into the zone-date facts.
MEAN_MEASURES = ("trip_distance", "fare_amount", "total_amount")

# Metrics of the wide master table, in column order.
FACT_METRICS = ("fare_amount", "total_amount", "trip_distance", "trips_pickup")

# Valid taxi zone ids.
ZONE_MIN, ZONE_MAX = 1, 263

# Default target year of the cleaning rules.
TARGET_YEAR = 2025

# City bounding box for points of interest, in degrees, bounds included.
LAT_MIN, LAT_MAX = 40.4, 41.0
LON_MIN, LON_MAX = -74.3, -73.6

# POI category keyword rules: the first category with a keyword occurring
# as a substring of the lower-cased category text wins.
CATEGORY_RULES = (
    ("culture_attraction", ("museum", "theater", "library", "culture", "historic", "landmark")),
    ("park_recreation", ("park", "garden", "recreation", "playground", "beach")),
    ("transport_hub", ("station", "terminal", "airport", "ferry", "transit", "transport")),
    ("education", ("school", "college", "education", "university")),
    ("health", ("hospital", "clinic", "health")),
    ("civic_public_service", ("government", "civic", "court", "police", "fire")),
)
OTHER_CATEGORY = "other"

# All seven categories in alphabetical order, the order of the count columns.
CATEGORIES = tuple(sorted([name for name, _ in CATEGORY_RULES] + [OTHER_CATEGORY]))

# Default POI text columns whose values decide the category.
CATEGORY_COLUMNS = ("FACI_DOM", "FACILITY_T", "THEME")

# Weather defaults: main station and metric thresholds (mm, deg C).
MAIN_STATION = "ZZW00090001"
HEAVY_RAIN_MM = 10.0
PLEASANT_MIN_C = 15.0
PLEASANT_MAX_C = 27.0
WEATHER_READINGS = ("TMAX", "TMIN", "PRCP", "AWND", "SNOW")

# Lambert conformal conic (two standard parallels) of the zone layer:
# ellipsoid, parallels, origin, false easting/northing and the US survey foot.
LCC_FEET = dict(
    a=6378137.0,
    inv_f=298.257222101,
    lat1=41.0333333333333,
    lat2=40.6666666666667,
    lat0=40.1666666666667,
    lon0=-74.0,
    false_easting=984250.0,
    false_northing=0.0,
    unit_m=0.304800609601219,
)
