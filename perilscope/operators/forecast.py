"""Landed weather-forecast requests: JSON parsing, usability checks, 24-hour summaries.

A request is usable when its status is 200 and its body is a JSON object whose ``list`` array
has at least one slot, and the first min(8, n) slots all carry a numeric ``main.temp`` and
``wind.speed``.  Temperatures, rain and wind are parsed as exact decimals, summed and averaged
exactly, then rounded half to even at two places.  Parsing is per row (no shuffle); duplicate
landings of one request are collapsed after parsing, so only the small summaries shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.config import WeatherSettings
from perilscope.functions.timefmt import utc_date
from perilscope.schemas import FORECAST_BODY, FORECAST_SLOT, MEASURE_DECIMAL

SUMMARY_COLUMNS = ("fetch_id", "city", "requested_at", "slots_used", "avg_temp",
                   "total_rain_24h", "avg_wind")
QUARANTINE_COLUMNS = ("fetch_id", "city", "requested_at", "http_status", "reason")


def slot_texts(payload: Column) -> Column:
    """The ``list`` array of a body as JSON texts; null unless the body is one whole JSON object
    with such an array."""
    bodies = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), FORECAST_BODY)
    return F.when(F.size(bodies) == 1, bodies[0]["list"])


def parsed_slot(text: Column) -> Column:
    """One slot; a measure that isn't a number is null."""
    return F.from_json(text, FORECAST_SLOT, {"allowNonNumericNumbers": "false"})


def _zero() -> Column:
    return F.lit(0).cast(MEASURE_DECIMAL)


def _decimal_sum(slots: Column, value) -> Column:
    return F.aggregate(slots, _zero(), lambda acc, s: (acc + value(s).cast(MEASURE_DECIMAL)).cast(MEASURE_DECIMAL))


def _round2(col: Column) -> Column:
    return F.bround(col, 2).cast("double")


def summarize_request(df: DataFrame, settings: WeatherSettings = WeatherSettings()) -> DataFrame:
    """Per landed row: usability, the first disqualifying reason and the 24-hour values.

    Adds ``usable``, ``reason`` (null when usable), ``slots_used``, ``avg_temp``,
    ``total_rain_24h`` and ``avg_wind`` and drops the payload.
    """
    slots, head = F.col("_slots"), F.col("_head")
    n = F.size(slots)
    complete = F.forall(head, lambda s: s["main"]["temp"].isNotNull()
                        & s["wind"]["speed"].isNotNull())
    status = F.col("http_status")
    reason = (F.when(status.isNull(), F.lit("timeout"))
              .when(status != 200, F.lit("http_error"))
              .when(slots.isNull(), F.lit("bad_json"))
              .when(n == 0, F.lit("empty_list"))
              .when(~complete, F.lit("bad_slot")))
    used = F.least(n, F.lit(settings.horizon_slots))
    ok = reason.isNull()
    temp_sum = _decimal_sum(head, lambda s: s["main"]["temp"])
    wind_sum = _decimal_sum(head, lambda s: s["wind"]["speed"])
    rain_sum = _decimal_sum(head, lambda s: F.coalesce(s["rain"]["3h"], _zero()))
    keep = [c for c in df.columns if c != "payload"]
    parsed = df.select(*keep, F.when(status == 200, slot_texts(F.col("payload"))).alias("_slots"))
    parsed = parsed.withColumn("_head", F.transform(F.slice(slots, 1, settings.horizon_slots), parsed_slot))
    return parsed.select(
        *keep,
        ok.alias("usable"),
        reason.alias("reason"),
        F.when(ok, used).alias("slots_used"),
        F.when(ok, _round2(temp_sum / used)).alias("avg_temp"),
        F.when(ok, _round2(rain_sum)).alias("total_rain_24h"),
        F.when(ok, _round2(wind_sum / used)).alias("avg_wind"))


def one_per_request(df: DataFrame) -> DataFrame:
    """Collapse re-delivered copies: rows sharing a fetch_id are identical."""
    return df.dropDuplicates(["fetch_id"])


def request_summaries(payloads: DataFrame, settings: WeatherSettings = WeatherSettings()) -> DataFrame:
    """Every request once, with its usability, reason and 24-hour values."""
    return one_per_request(summarize_request(payloads, settings))


def forecast_24h(payloads: DataFrame, settings: WeatherSettings = WeatherSettings()) -> DataFrame:
    """Usable requests with their 24-hour mean temperature, total rain and mean wind."""
    return usable_only(request_summaries(payloads, settings))


def usable_only(summaries: DataFrame) -> DataFrame:
    return summaries.where(F.col("usable")).select(*SUMMARY_COLUMNS)


def quarantined_only(summaries: DataFrame) -> DataFrame:
    return summaries.where(~F.col("usable")).select(*QUARANTINE_COLUMNS)


def forecast_quarantine(payloads: DataFrame,
                        settings: WeatherSettings = WeatherSettings()) -> DataFrame:
    """Unusable requests, each with the first reason that disqualifies it."""
    return quarantined_only(request_summaries(payloads, settings))


def parsed_requests(payloads: DataFrame) -> DataFrame:
    """Requests of status 200 with the slots of their body, in order."""
    slots = F.transform(slot_texts(F.col("payload")), parsed_slot)
    return payloads.where(F.col("http_status") == 200).select("fetch_id", "city", "requested_at", slots.alias("slots"))


def split_slots(requests: DataFrame) -> DataFrame:
    """One row per slot of the parsed requests; rain defaults to 0."""
    s = F.col("_s")
    return requests.select("fetch_id", "city", "requested_at", F.posexplode("slots").alias("slot", "_s")).select(
        "fetch_id", F.col("slot").cast("int").alias("slot"), "city", "requested_at",
        F.timestamp_seconds(s["dt"]).alias("slot_time"),
        s["main"]["temp"].alias("temp"),
        F.coalesce(s["rain"]["3h"], F.lit(0.0)).alias("rain_3h"),
        s["wind"]["speed"].alias("wind_speed"))


def forecast_slots(payloads: DataFrame) -> DataFrame:
    """One row per (fetch_id, slot) of every parsable status-200 body."""
    return split_slots(one_per_request(parsed_requests(payloads)))


def fetch_health(spark: SparkSession, payloads: DataFrame,
                 settings: WeatherSettings = WeatherSettings(),
                 late_after_seconds: int = 3600) -> DataFrame:
    """Daily landing health per city and UTC request date.

    Rows are first reduced to one row per request (with its landed-row count), so the distinct
    counts become plain sums over a table that has one row per request.
    """
    per_request = (summarize_request(payloads, settings)
                   .groupBy("fetch_id")
                   .agg(F.any_value("city").alias("city"),
                        F.any_value("requested_at").alias("requested_at"),
                        F.any_value("landed_at").alias("landed_at"),
                        F.any_value("usable").alias("usable"),
                        F.count(F.lit(1)).alias("landed_rows")))
    late = (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("requested_at"))
            > F.lit(late_after_seconds * 1_000_000))
    return (per_request
            .withColumn("request_date", utc_date(F.col("requested_at"), spark))
            .groupBy("city", "request_date")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("usable")).alias("usable"),
                 F.count_if(~F.col("usable")).alias("quarantined"),
                 F.count_if(late).alias("late"),
                 (F.sum("landed_rows") - F.count(F.lit(1))).alias("redelivered")))
