"""Column contracts of the forecast tables.

The flat contract is the 34 columns every transform produces, in this order;
the raw table appends four lineage columns.  Types are the raw table's.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 34 contract columns in contract order, with their raw types.
CONTRACT_TYPES: list[tuple[str, str]] = [
    ("dt", "bigint"),
    ("visibility", "bigint"),
    ("pop", "double"),
    ("dt_txt", "string"),
    ("main_temp", "double"),
    ("main_feels_like", "double"),
    ("main_temp_min", "double"),
    ("main_temp_max", "double"),
    ("main_pressure", "bigint"),
    ("main_sea_level", "bigint"),
    ("main_grnd_level", "bigint"),
    ("main_humidity", "bigint"),
    ("main_temp_kf", "double"),
    ("main_dew_point", "double"),
    ("clouds_all", "bigint"),
    ("wind_speed", "double"),
    ("wind_deg", "bigint"),
    ("wind_gust", "double"),
    ("sys_pod", "string"),
    ("rain_3h", "double"),
    ("snow_3h", "double"),
    ("city_id", "bigint"),
    ("city_name", "string"),
    ("city_country", "string"),
    ("city_population", "bigint"),
    ("city_timezone", "bigint"),
    ("city_sunrise", "bigint"),
    ("city_sunset", "bigint"),
    ("city_coord_lat", "double"),
    ("city_coord_lon", "double"),
    ("weather_id", "bigint"),
    ("weather_main", "string"),
    ("weather_description", "string"),
    ("weather_icon", "string"),
]

# Lineage columns appended by stamping, in order.
LINEAGE_TYPES: list[tuple[str, str]] = [
    ("source_file_name", "string"),
    ("source_file_ts", "timestamp_ntz"),
    ("ingested_at", "timestamp_ntz"),
    ("dag_run_id", "string"),
]

RAW_TYPES = CONTRACT_TYPES + LINEAGE_TYPES
CONTRACT_COLUMNS = [c for c, _ in CONTRACT_TYPES]
LINEAGE_COLUMNS = [c for c, _ in LINEAGE_TYPES]
RAW_COLUMNS = [c for c, _ in RAW_TYPES]
RAW_TYPE_OF = dict(RAW_TYPES)

LONG_COLUMNS = [c for c, t in CONTRACT_TYPES if t == "bigint"]
DOUBLE_COLUMNS = [c for c, t in CONTRACT_TYPES if t == "double"]
TEXT_COLUMNS = [c for c, t in CONTRACT_TYPES if t == "string"]

_SPARK_TYPES = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def struct_of(types: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(c, _SPARK_TYPES[t], True) for c, t in types])


RAW_SCHEMA = struct_of(RAW_TYPES)
CONTRACT_SCHEMA = struct_of(CONTRACT_TYPES)

# Staged columns: the contract retyped, minus main_dew_point and all lineage
# but ingested_at, plus the tie count.
STAGED_COLUMNS = [
    "dt_utc", "visibility", "pop", "local_dt", "main_temp", "main_feels_like",
    "main_temp_min", "main_temp_max", "main_pressure", "main_sea_level",
    "main_grnd_level", "main_humidity", "main_temp_kf", "clouds_all",
    "wind_speed", "wind_deg", "wind_gust", "sys_pod", "rain_3h", "snow_3h",
    "city_id", "city_name", "city_country", "city_population", "city_timezone",
    "city_sunrise", "city_sunset", "city_coord_lat", "city_coord_lon",
    "weather_id", "weather_main", "weather_description", "weather_icon",
    "ingested_at", "tie_count",
]

# Measures staged as decimal(18,2), coordinates as decimal(9,6).
MEASURE_COLUMNS = [
    "pop", "main_temp", "main_feels_like", "main_temp_min", "main_temp_max",
    "main_temp_kf", "wind_speed", "wind_gust", "rain_3h", "snow_3h",
]
COORD_COLUMNS = ["city_coord_lat", "city_coord_lon"]
TRIMMED_COLUMNS = [
    "sys_pod", "city_name", "city_country",
    "weather_main", "weather_description", "weather_icon",
]

# Forecast fact columns in model order.
FACT_COLUMNS = [
    "local_dt", "city_country", "city_name", "city_id", "main_temp",
    "main_temp_min", "main_temp_max", "main_feels_like", "main_humidity",
    "clouds_all", "rain_3h", "snow_3h", "wind_speed", "wind_gust",
    "weather_main", "weather_description", "weather_id", "ingested_at",
]

ENRICHED_COLUMNS = [
    "local_dt", "city_id", "city_name", "city_country", "main_temp",
    "main_temp_min", "main_temp_max", "main_feels_like", "main_humidity",
    "wind_speed", "wind_gust", "clouds_all", "rain_3h", "snow_3h",
    "weather_main", "weather_description", "weather_id", "pop",
    "temp_category", "wind_category", "precip_type",
]

CITY_DIMENSION_COLUMNS = [
    "city_id", "city_name", "city_country", "city_population",
    "city_timezone", "city_coord_lat", "city_coord_lon",
]

CURRENT_CONDITIONS_COLUMNS = [
    "local_dt", "city_id", "city_name", "city_country", "main_temp",
    "main_feels_like", "main_humidity", "wind_speed", "wind_gust",
    "clouds_all", "rain_3h", "snow_3h", "weather_main", "weather_description",
    "pop", "temp_category", "wind_category", "precip_type",
]

DAILY_COLUMNS = [
    "forecast_date", "city_id", "city_name", "city_country", "temp_min",
    "temp_max", "temp_avg", "feels_like_avg", "humidity_avg",
    "wind_speed_avg", "clouds_avg", "total_rain", "total_snow",
    "forecast_periods",
]

# Accepted condition names for weather_main.
WEATHER_MAIN_VALUES = [
    "Clear", "Clouds", "Rain", "Drizzle", "Thunderstorm", "Snow", "Mist",
    "Smoke", "Haze", "Dust", "Fog", "Sand", "Ash", "Squall", "Tornado",
]
