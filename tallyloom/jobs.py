"""Common end-to-end jobs. Each input may be a DataFrame or a path to raw files.

The ``columns`` parameter, where present, maps standard column names to those in the caller's table.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import (
    ads,
    movies,
    people,
    purchases,
    similarity,
    weather,
    words,
)
from tallyloom.operators.graph import links, traversal
from tallyloom.operators.hashtags import register_posts_view
from tallyloom.plans.lineage import materialize
from tallyloom.sources import inputs
from tallyloom.sources.delimited import TITLES
from tallyloom.sources.inputs import ColumnNames, Source, Titles

logger = logging.getLogger(__name__)

# Default source and target hero ids for the degrees-of-separation search.
SOURCE_HERO = 5306
TARGET_HERO = 14

_CO_RATING_COLUMNS = ("user_id", "movie_id", "rating")


def ad_report(spark: SparkSession, delivery: Source) -> ads.AdReports:
    """Log the schema of the Parquet delivery data and produce the four advertising reports."""
    df = inputs.ad_delivery(spark, delivery)
    logger.info("Advertising delivery has this schema:\n%s", df.schema.treeString())
    return ads.ad_reports(
        inputs.require_columns(df, ads.PLACEMENT_KEYS + ads.MEASURES, "ad delivery")
    )


def popular_movies(
    spark: SparkSession,
    ratings: Source,
    titles: Titles,
    encoding: str = TITLES.encoding,
    columns: ColumnNames | None = None,
) -> DataFrame:
    """Rank movies by rating count. In title files, quotes are read literally and the last line per id is used."""
    df = inputs.load_ratings(spark, ratings, columns, ["movie_id"])
    return movies.popular_movies(
        df, inputs.load_titles(spark, titles, encoding, quoted=False)
    )


def similar_movies(
    spark: SparkSession,
    ratings: Source,
    titles: Titles,
    movie_id: int | None = None,
    encoding: str = TITLES.encoding,
    columns: ColumnNames | None = None,
) -> DataFrame:
    """Return the ten movies most similar to ``movie_id``, which defaults to the most-rated movie."""
    df = inputs.load_ratings(spark, ratings, columns, _CO_RATING_COLUMNS)
    if not isinstance(ratings, DataFrame):
        # The ratings are scanned up to three times; materialize them so raw files are parsed only once.
        df = materialize(df)
    if movie_id is None:
        movie_id = next(iter(similarity.most_rated_movies(df, 1)), None)
    return similarity.similar_movies(
        df, inputs.load_titles(spark, titles, encoding), movie_id
    )


def store_similarities(
    spark: SparkSession, ratings: Source, path: str, columns: ColumnNames | None = None
) -> DataFrame:
    """Compute pairwise movie similarities and write them to ``path`` for ``look_up_similar_movies``."""
    return similarity.SimilarityTable.write(
        inputs.load_ratings(spark, ratings, columns, _CO_RATING_COLUMNS), path
    ).pairs


def look_up_similar_movies(
    spark: SparkSession,
    path: str,
    titles: Titles,
    movie_ids: Sequence[int],
    encoding: str = TITLES.encoding,
) -> DataFrame:
    """Look up the ten movies most similar to each of ``movie_ids`` in the precomputed table at ``path``."""
    return similarity.SimilarityTable.read(spark, path).look_up(
        inputs.load_titles(spark, titles, encoding), movie_ids
    )


def most_connected_hero(spark: SparkSession, graph: Source, names: Source) -> DataFrame:
    """Return the hero with the most co-appearances."""
    return links.most_connected(
        inputs.load_graph(spark, graph), inputs.hero_names(spark, names)
    )


def least_connected_heroes(
    spark: SparkSession, graph: Source, names: Source
) -> DataFrame:
    """Return all named heroes tied for the fewest co-appearances."""
    return links.least_connected(
        inputs.load_graph(spark, graph), inputs.hero_names(spark, names)
    )


def degrees_of_separation(
    spark: SparkSession,
    graph: Source,
    source: int = SOURCE_HERO,
    target: int = TARGET_HERO,
    max_hops: int = traversal.MAX_HOPS,
) -> DataFrame:
    """Return the hop count between two heroes and the number of directions from which the target is reached."""
    return traversal.separation(
        inputs.load_graph(spark, graph), source, target, max_hops
    )


def friends_by_age(
    spark: SparkSession, table: DataFrame | None = None, path: str | None = None
) -> DataFrame:
    """Compute the mean friend count by age from ``table``, falling back to CSV files with a header at ``path``."""
    return people.mean_friends_by_age(inputs.people(spark, table, path))


def min_temperature(
    spark: SparkSession, readings: Source, columns: ColumnNames | None = None
) -> DataFrame:
    """Return each station's lowest minimum temperature, both raw and in Fahrenheit."""
    required_columns = ["station_id", "measure_type", "temperature"]
    return weather.min_temperatures(
        inputs.load_weather(spark, readings, columns, required_columns)
    )


def total_spent(
    spark: SparkSession, orders: Source, columns: ColumnNames | None = None
) -> DataFrame:
    """Return the total spend per customer in ascending order."""
    return purchases.total_spent(
        inputs.load_purchases(spark, orders, columns, ["customer_id", "amount_spent"])
    )


def word_count(
    spark: SparkSession,
    text: Source | None = None,
    inline: str | None = None,
    text_column: str = "line",
) -> DataFrame:
    """Count word occurrences in a table's ``text_column``, in text files or in an ``inline`` string."""
    return words.word_counts(inputs.text(spark, text, inline, text_column), text_column)


def hashtags(spark: SparkSession, posts: Source, view_name: str = "posts") -> DataFrame:
    """Register the posts view and hashtag SQL functions, then explode each post into one row per hashtag."""
    register_posts_view(inputs.load_posts(spark, posts), view_name)
    query = """
        SELECT * EXCEPT (num_hashtags), num_hashtags
        FROM (SELECT *, count_hashtags(text) AS num_hashtags FROM IDENTIFIER(:posts)), LATERAL extract_hashtags(text)
    """
    return spark.sql(query, {"posts": view_name})
