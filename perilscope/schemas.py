"""Declared schemas of the landed tables and of the JSON forecast bodies."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()

# Raw disaster export, one field per export column, in header order.
RAW_EVENT_FIELDS = (
    ("dis_no", S), ("classification_key", S), ("disaster_group", S), ("disaster_subgroup", S),
    ("disaster_type", S), ("disaster_subtype", S), ("event_name", S), ("iso", S), ("country", S),
    ("subregion", S), ("region", S), ("location", S), ("origin", S), ("associated_types", S),
    ("start_year", I), ("start_month", I), ("start_day", I),
    ("end_year", I), ("end_month", I), ("end_day", I),
    ("total_deaths", S), ("no_injured", S), ("no_affected", S), ("no_homeless", S),
    ("total_affected", S), ("reconstruction_costs_kusd", S), ("insured_damage_kusd", S),
    ("total_damage_kusd", S), ("total_damage_adjusted_kusd", S), ("cpi", D),
    ("entry_date", T.DateType()), ("last_update", T.TimestampType()),
)

RAW_EVENTS = T.StructType([T.StructField(n, t, True) for n, t in RAW_EVENT_FIELDS])
RAW_EVENT_COLUMNS = tuple(n for n, _ in RAW_EVENT_FIELDS)

FORECAST_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType(), True),
    T.StructField("city", S, True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("http_status", I, True),
    T.StructField("payload", S, True),
])

STATE_CLIMATE = T.StructType([
    T.StructField("state", S, True),
    T.StructField("city", S, True),
    T.StructField("normal_rain_mm", D, True),
    T.StructField("normal_temp_c", D, True),
    T.StructField("normal_wind_ms", D, True),
    T.StructField("rain_range_mm", D, True),
    T.StructField("temp_range_c", D, True),
    T.StructField("wind_range_ms", D, True),
])

WEATHER_OBSERVATIONS = T.StructType([
    T.StructField("station_id", T.LongType(), True),
    T.StructField("city", S, True),
    T.StructField("obs_date", T.DateType(), True),
    T.StructField("rain_mm", D, True),
    T.StructField("temp_c", D, True),
    T.StructField("wind_ms", D, True),
])

# Forecast measures are parsed as doubles, which the parser refuses to read from text, and summed as
# decimals, so that sums and means are exact before rounding.
MEASURE_DECIMAL = T.DecimalType(30, 10)

FORECAST_SLOT = T.StructType([
    T.StructField("dt", T.LongType(), True),
    T.StructField("main", T.StructType([T.StructField("temp", D, True)]), True),
    T.StructField("wind", T.StructType([T.StructField("speed", D, True)]), True),
    T.StructField("rain", T.StructType([T.StructField("3h", D, True)]), True),
])

# Slots stay text until they are needed: one that is no object spoils only itself.
FORECAST_BODY = T.ArrayType(T.StructType([T.StructField("list", T.ArrayType(S, True), True)]))

TABLE_SCHEMAS = {
    "disaster_events": RAW_EVENTS,
    "forecast_payloads": FORECAST_PAYLOADS,
    "state_climate": STATE_CLIMATE,
    "weather_observations": WEATHER_OBSERVATIONS,
}


def type_name(data_type: T.DataType) -> str:
    """Short SQL name of a declared type (``string``, ``int``, ``double``, ``date``, ``timestamp``)."""
    return data_type.simpleString()
