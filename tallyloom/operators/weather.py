"""Reports on daily station readings: ``station_id, obs_date, measure_type, temperature``.

Dates are yyyymmdd integers and temperatures are in tenths of a degree Celsius.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_date

from tallyloom.functions.dates import date_from_yyyymmdd

# Measure types for the daily minimum and maximum temperature.
DAILY_LOW = "TMIN"
DAILY_HIGH = "TMAX"

# Readings whose absolute value exceeds this, such as the failure sentinel -9999, are invalid.
TEMPERATURE_LIMIT_TENTHS = 1000


def min_temperatures(readings: DataFrame, measure_type: str = DAILY_LOW) -> DataFrame:
    """Return each station's minimum reading of one type, raw and in Fahrenheit to two decimals, coldest first.

    Readings are not validated, so a failure sentinel shows up as the minimum.
    """
    # Hundredths of °F are exact in a double (tenths of °C × 18 + 3200), so halves always round away from zero.
    fahrenheit = expr("round(min_temperature * 18 + 3200) / 100")
    return (
        readings.filter(col("measure_type") == measure_type)
        .groupBy("station_id")
        .agg(expr("double(min(temperature)) AS min_temperature"))
        .withColumn("temperature_f", fahrenheit)
        .orderBy("temperature_f", "station_id")
    )


def filter_valid_readings(readings: DataFrame, *measure_types: str) -> DataFrame:
    """Keep readings of the given types with a station id, a valid date and an in-range temperature, cast to double."""
    return (
        readings.filter(col("measure_type").isin(*measure_types))
        .filter(
            f"station_id IS NOT NULL AND temperature BETWEEN {-TEMPERATURE_LIMIT_TENTHS} AND {TEMPERATURE_LIMIT_TENTHS}"
        )
        .filter(date_from_yyyymmdd("obs_date").isNotNull())
        .selectExpr(
            "station_id",
            "obs_date",
            "measure_type",
            "double(temperature) AS temperature",
        )
    )


def daily_extremes(readings: DataFrame) -> DataFrame:
    """Return ``station_id, obs_date, low, high``: each day's minimum valid low and maximum valid high, or null."""
    return (
        filter_valid_readings(readings, DAILY_LOW, DAILY_HIGH)
        .groupBy("station_id", "obs_date")
        .agg(
            expr(f"min(if(measure_type = '{DAILY_LOW}', temperature, NULL)) AS low"),
            expr(f"max(if(measure_type = '{DAILY_HIGH}', temperature, NULL)) AS high"),
        )
    )


def monthly_summaries(readings: DataFrame) -> DataFrame:
    """Aggregate by station and month (yyyymm): days with a low, and the min low, mean low and max high in °C."""
    return (
        daily_extremes(readings)
        .groupBy("station_id", expr("int(obs_date DIV 100) AS obs_month"))
        .agg(
            expr("int(count(low)) AS low_days"),
            expr("min(low) / 10 AS lowest_c"),
            expr("avg(low) / 10 AS mean_low_c"),
            expr("max(high) / 10 AS highest_c"),
        )
    )


def frost_spells(readings: DataFrame) -> DataFrame:
    """Find each station's runs of consecutive days with a low below zero. A day without a reading ends a run."""
    frost_days = (
        filter_valid_readings(readings.filter("temperature < 0"), DAILY_LOW)
        .groupBy("station_id", "obs_date")
        .agg(F.min("temperature").alias("low"))
        .withColumn("day", date_from_yyyymmdd("obs_date"))
    )
    # Gaps and islands: date minus row number is constant within a run. Each station has at most one row per day.
    row_number = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    return (
        frost_days.withColumn("spell", unix_date("day") - row_number)
        .groupBy("station_id", "spell")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            expr("int(count(*)) AS frost_days"),
            expr("min(low) / 10 AS lowest_c"),
        )
        .drop("spell")
    )
