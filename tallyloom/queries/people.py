"""Queries over the table ``people`` and the people files in ``feed_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom import jobs
from tallyloom.operators import people
from tallyloom.queries.sql_fragments import split_feed_lines, parse_numeric_sql
from tallyloom.sources.headed import FilesWithHeaders
from tallyloom.sources.tables import read_feed, read_table

AVG_FRIENDS_BY_AGE_SQL = (
    "SELECT age, avg(friends) AS friends_avg FROM people GROUP BY age"
)


def avg_friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of friends by age."""
    return jobs.friends_by_age(spark, table=read_table(spark, data_dir, "people"))


FRIENDS_BY_AGE_BAND_SQL = """
SELECT age // 10 * 10 AS age_band, count(*) AS people_count, avg(friends) AS friends_avg,
       list(friends ORDER BY friends)[(count(*) + 1) // 2] AS friends_median,
       list(friends ORDER BY friends)[(9 * count(*) + 9) // 10] AS friends_p90
FROM people WHERE age BETWEEN 0 AND 119 AND friends >= 0 GROUP BY age_band
"""


def friends_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of friend counts for each ten-year age band."""
    return people.friends_by_age_band(read_table(spark, data_dir, "people"))


INFER_PEOPLE_SCHEMA_SQL = f"""
WITH lines AS {split_feed_lines("people", ",")},
header_fields AS (
    SELECT file_name, line_no AS header_no, unnest(fields) AS name, generate_subscripts(fields, 1)::INT AS column_no
    FROM (SELECT DISTINCT ON (file_name) * FROM lines ORDER BY line_no)
),
cells AS (
    SELECT header_fields.*, line_no, fields[column_no] AS field
    FROM header_fields LEFT JOIN lines ON lines.file_name = header_fields.file_name AND line_no > header_no
)
SELECT file_name, column_no, coalesce(name, '') AS column_name,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+')) THEN 'integer'
            WHEN count({parse_numeric_sql("field", "DOUBLE")}) = count(field) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_no) - count(field) AS null_count
FROM cells GROUP BY file_name, column_no, name
"""


def infer_people_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each file in the people feed by scanning all of its lines."""
    return FilesWithHeaders(read_feed(spark, data_dir, "people")).inferred_schemas()
