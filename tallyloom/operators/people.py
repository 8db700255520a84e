"""Friend count statistics for a social network's members, from the columns ``age`` and ``friends``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from tallyloom.plans.ranking import running_totals

MAX_PLAUSIBLE_AGE = 119
BAND_YEARS = 10


def mean_friends_by_age(people: DataFrame) -> DataFrame:
    """Return the unrounded mean friend count per age, youngest first. Ages are not validated."""
    return people.groupBy("age").agg(avg("friends").alias("friends_avg")).orderBy("age")


def friends_by_age_band(people: DataFrame) -> DataFrame:
    """Return the number of people and the mean, median and p90 friend count per ten-year band of plausible ages.

    Exact percentiles are computed from a cumulative histogram, which avoids collecting or sorting a band's rows.
    """
    histogram = (
        people.filter(f"age BETWEEN 0 AND {MAX_PLAUSIBLE_AGE} AND friends >= 0")
        .groupBy(expr(f"age - age % {BAND_YEARS} AS age_band"), "friends")
        .agg(count("*").alias("members"))
    )
    return (
        running_totals(
            histogram, ["friends"], {"position": "members"}, within=["age_band"]
        )
        .groupBy("age_band")
        .agg(
            F.sum("members").alias("people_count"),
            expr("sum(double(friends) * members) / sum(members) AS friends_avg"),
            expr(
                "min(friends) FILTER (WHERE 2 * position >= final.position) AS friends_median"
            ),
            expr(
                "min(friends) FILTER (WHERE 10 * position >= 9 * final.position) AS friends_p90"
            ),
        )
    )
