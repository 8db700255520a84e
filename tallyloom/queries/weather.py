"""Queries over the ``weather`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom import jobs
from tallyloom.operators import weather
from tallyloom.sources.tables import read_table

STATION_MIN_TEMPERATURE_SQL = """
SELECT station_id, min(temperature)::DOUBLE AS min_temperature,
       round(min_temperature * 0.1 * 1.8 + 32, 2) AS temperature_f
FROM weather WHERE measure_type = 'TMIN' GROUP BY station_id
"""


def station_min_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's lowest minimum temperature, in raw units and in Fahrenheit."""
    return jobs.min_temperature(spark, read_table(spark, data_dir, "weather"))


STATION_DAYS = """(
    SELECT station_id, obs_date, try_strptime(obs_date::VARCHAR, '%Y%m%d')::DATE AS day,
           min(temperature::DOUBLE) FILTER (measure_type = 'TMIN') AS low,
           max(temperature::DOUBLE) FILTER (measure_type = 'TMAX') AS high
    FROM weather
    WHERE station_id IS NOT NULL AND obs_date BETWEEN 10000000 AND 99999999 AND day IS NOT NULL
      AND temperature BETWEEN -1000 AND 1000 AND measure_type IN ('TMIN', 'TMAX')
    GROUP BY station_id, obs_date
)"""

STATION_MONTHLY_SUMMARY_SQL = f"""
SELECT station_id, obs_date // 100 AS obs_month, count(low)::INT AS low_days,
       min(low) / 10 AS lowest_c, avg(low) / 10 AS mean_low_c, max(high) / 10 AS highest_c
FROM {STATION_DAYS} GROUP BY station_id, obs_month
"""


def station_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures by station and month, excluding invalid readings."""
    return weather.monthly_summaries(read_table(spark, data_dir, "weather"))


STATION_FROST_SPELLS_SQL = f"""
WITH frost AS (FROM {STATION_DAYS} WHERE low < 0),
starts AS (
    SELECT station_id, day AS start_date
    FROM frost ANTI JOIN frost before ON before.station_id = frost.station_id AND before.day = frost.day - 1
)
SELECT frost.station_id, start_date, max(day) AS end_date, count(*)::INT AS frost_days, min(low) / 10 AS lowest_c
FROM frost ASOF JOIN starts ON starts.station_id = frost.station_id AND day >= start_date
GROUP BY frost.station_id, start_date
"""


def station_frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all runs of consecutive frost days for each station."""
    return weather.frost_spells(read_table(spark, data_dir, "weather"))
