"""Similarity and recommendation queries over the ``ratings`` and ``movies`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom import jobs
from tallyloom.learning import rating_model
from tallyloom.learning.tastes import TasteModel
from tallyloom.operators import similarity
from tallyloom.operators.incremental import StoredSimilarities
from tallyloom.plans.lineage import scratch_path
from tallyloom.queries.movies import FOURTH_QUARTER
from tallyloom.sources.tables import read_table

_FIRST_TITLES = (
    "(SELECT DISTINCT ON (movie_id) movie_id, title FROM movies ORDER BY line_no)"
)

CO_RATING_PAIRS_SQL = """
SELECT a.movie_id AS movie1, b.movie_id AS movie2, a.rating AS rating1, b.rating AS rating2
FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
"""


def co_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of ratings given by the same user to two different movies."""
    return similarity.co_rating_pairs(_read_ratings(spark, data_dir))


MOVIE_COSINE_SIMILARITY_SQL = f"""
SELECT movie1, movie2, CASE WHEN norm > 0 THEN product / norm ELSE 0 END AS score, num_pairs FROM (
    SELECT movie1, movie2, sum(rating1::DOUBLE * rating2) AS product, count(rating1::DOUBLE * rating2) AS num_pairs,
           sqrt(sum(rating1::DOUBLE * rating1)) * sqrt(sum(rating2::DOUBLE * rating2)) AS norm
    FROM ({CO_RATING_PAIRS_SQL}) GROUP BY movie1, movie2
)
"""


def movie_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full movie-to-movie cosine similarity table and write it to shared storage for later lookups."""
    return jobs.store_similarities(
        spark, _read_ratings(spark, data_dir), scratch_path(spark, "movie-similarities")
    )


_RANKED_PARTNERS = f"""
kept AS MATERIALIZED (FROM ({MOVIE_COSINE_SIMILARITY_SQL}) WHERE score > 0.97 AND num_pairs > 50),
partners AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY movie1 ORDER BY round(score, 12) DESC, movie2)::INT AS rank
    FROM (FROM kept UNION ALL SELECT movie2, movie1, score, num_pairs FROM kept) QUALIFY rank <= 10
)"""

SIMILAR_MOVIES_SQL = f"""
WITH {_RANKED_PARTNERS}
SELECT movie1 AS query_movie_id, own.title AS query_title, movie2 AS movie_id, other.title, score, num_pairs AS strength
FROM partners
LEFT JOIN {_FIRST_TITLES} own ON own.movie_id = movie1
LEFT JOIN {_FIRST_TITLES} other ON other.movie_id = movie2
WHERE movie1 = (
    SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 1
)
"""


def similar_movies(
    spark: SparkSession, data_dir: str, movie_id: int | None = None
) -> DataFrame:
    """Return the ten movies most similar to ``movie_id``, which defaults to the most-rated movie."""
    return jobs.similar_movies(
        spark,
        _read_ratings(spark, data_dir),
        read_table(spark, data_dir, "movies"),
        movie_id,
    )


STORED_SIMILARITY_LOOKUP_SQL = f"""
WITH {_RANKED_PARTNERS}
SELECT movie1 AS query_movie_id, own.title AS query_title, rank, movie2 AS movie_id, other.title, score,
       num_pairs AS strength
FROM partners
LEFT JOIN {_FIRST_TITLES} own ON own.movie_id = movie1
LEFT JOIN {_FIRST_TITLES} other ON other.movie_id = movie2
WHERE movie1 IN (
    SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 10
)
"""


def stored_similarity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the similarity table, then serve lookups for the ten most-rated movies without recomputing scores."""
    ratings = _read_ratings(spark, data_dir)
    path = scratch_path(spark, "movie-similarities")
    jobs.store_similarities(spark, ratings, path)
    query_movies = similarity.most_rated_movies(ratings, 10)
    return jobs.look_up_similar_movies(
        spark, path, read_table(spark, data_dir, "movies"), query_movies
    )


SIMILARITY_THRESHOLD_BACKTEST_SQL = f"""
WITH usable AS (FROM ratings WHERE COLUMNS(*) IS NOT NULL AND rating BETWEEN 1 AND 5),
training AS MATERIALIZED (FROM usable WHERE rated_at < {FOURTH_QUARTER}),
later_likes AS (
    SELECT DISTINCT user_id, movie_id, 1 AS hit FROM usable WHERE rated_at >= {FOURTH_QUARTER} AND rating > 3
),
grid AS (FROM (VALUES (0.95), (0.97), (0.99)) scores(min_score), (VALUES (10), (50), (100)) strengths(min_strength)),
pairs AS (
    SELECT a.movie_id, b.movie_id AS partner, count(*) AS strength,
           round(sum(a.rating * b.rating) / (sqrt(sum(a.rating ** 2)) * sqrt(sum(b.rating ** 2))), 12) AS score
    FROM training a JOIN training b ON a.user_id = b.user_id AND a.movie_id != b.movie_id GROUP BY ALL
),
lists AS MATERIALIZED (
    FROM grid JOIN pairs ON score > min_score AND strength > min_strength
    QUALIFY row_number() OVER (PARTITION BY min_score, min_strength, movie_id ORDER BY score DESC, partner) <= 10
),
offers AS (
    SELECT min_score, min_strength, count(*) AS offers, count(hit) AS hits FROM (
        SELECT DISTINCT min_score, min_strength, user_id, partner AS movie_id
        FROM training JOIN lists USING (movie_id) WHERE rating > 3
    ) ANTI JOIN training USING (user_id, movie_id) LEFT JOIN later_likes USING (user_id, movie_id) GROUP BY ALL
),
coverage AS (SELECT min_score, min_strength, count(DISTINCT movie_id) AS movies FROM lists GROUP BY ALL)
SELECT min_score, min_strength, coalesce(movies, 0) AS covered_movies, coalesce(offers, 0) AS offer_count,
       coalesce(hits, 0) AS hit_count, hits / offers AS hit_rate
FROM grid LEFT JOIN coverage USING (min_score, min_strength) LEFT JOIN offers USING (min_score, min_strength)
"""


def similarity_threshold_backtest(
    spark: SparkSession, data_dir: str, cutoff: int = FOURTH_QUARTER
) -> DataFrame:
    """Backtest nine threshold combinations for movie coverage and hit rate, holding out ratings from ``cutoff`` on."""
    return similarity.threshold_backtest(
        *rating_model.split_by_time(_read_ratings(spark, data_dir), cutoff)
    )


SIMILAR_MOVIES_FOR_ALL_SQL = f"""
WITH {_RANKED_PARTNERS}
SELECT movie1 AS movie_id, rank, movie2 AS similar_movie_id, title AS similar_title, score, num_pairs
FROM partners LEFT JOIN {_FIRST_TITLES} titles ON titles.movie_id = movie2
"""


def similar_movies_for_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top ten similar movies for each movie and write them to shared storage for lookup by movie."""
    return similarity.publish_similar_lists(
        _read_ratings(spark, data_dir),
        read_table(spark, data_dir, "movies"),
        scratch_path(spark, "similar-movies"),
    )


USER_RECOMMENDATIONS_SQL = f"""
WITH {_RANKED_PARTNERS}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(weight, 12) DESC, movie_id)::INT AS rank,
       movie_id, weight
FROM (
    SELECT user_id, movie2 AS movie_id, sum(score) AS weight
    FROM (SELECT DISTINCT user_id, movie_id AS movie1 FROM ratings WHERE rating IN (4, 5) AND user_id IS NOT NULL)
    JOIN partners USING (movie1) GROUP BY user_id, movie2
) ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 10
"""


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten unseen movies per user, based on similarity to movies they liked."""
    return similarity.recommendations(_read_ratings(spark, data_dir))


SIMILAR_MOVIE_GROUPS_SQL = f"""
WITH RECURSIVE {_RANKED_PARTNERS},
links AS (SELECT movie1, movie2 FROM partners WHERE rank = 1 UNION SELECT movie2, movie1 FROM partners WHERE rank = 1),
family (movie_id, group_id) USING KEY (movie_id) AS (
    SELECT DISTINCT movie1, movie1 FROM links
    UNION ALL
    SELECT movie2, min(family.group_id) FROM family JOIN links ON movie1 = family.movie_id
    JOIN recurring.family known ON known.movie_id = movie2 AND family.group_id < known.group_id GROUP BY movie2
)
SELECT movie_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM family
"""


def similar_movie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the graph that links each movie to its most similar movie."""
    return similarity.movie_families(_read_ratings(spark, data_dir))


MOVIE_RATING_CORRELATION_SQL = f"""
SELECT movie1, movie2,
       CASE WHEN min(rating1) < max(rating1) AND min(rating2) < max(rating2) THEN corr(rating1, rating2) END
           AS correlation,
       count(*) AS num_pairs
FROM ({CO_RATING_PAIRS_SQL}) WHERE rating1 IS NOT NULL AND rating2 IS NOT NULL
GROUP BY movie1, movie2 HAVING num_pairs > 50
"""


def movie_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each movie pair with more than 50 co-ratings."""
    return similarity.rating_correlations(_read_ratings(spark, data_dir))


SIMILAR_USERS_SQL = """
WITH cells AS (
    SELECT user_id, movie_id, avg(rating) AS stars FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY user_id, movie_id QUALIFY count(*) OVER (PARTITION BY user_id) >= 20
)
SELECT a.user_id AS user1, b.user_id AS user2, count(*) AS common_movies,
       sum(a.stars * b.stars) / (sqrt(sum(a.stars * a.stars)) * sqrt(sum(b.stars * b.stars))) AS score
FROM cells a JOIN cells b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY user1, user2 HAVING common_movies >= 20
"""


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of ratings for user pairs with at least 20 movies in common."""
    return similarity.similar_users(_read_ratings(spark, data_dir))


SIMILARITY_INCREMENTAL_REFRESH_SQL = f"""
SELECT movie1, movie2, score, num_pairs, coalesce(old_pairs, 0) AS previous_num_pairs
FROM ({MOVIE_COSINE_SIMILARITY_SQL}) LEFT JOIN (
    SELECT movie1, movie2, count(rating1::DOUBLE * rating2) AS old_pairs
    FROM ({CO_RATING_PAIRS_SQL} WHERE a.rated_at < {FOURTH_QUARTER} AND b.rated_at < {FOURTH_QUARTER})
    GROUP BY movie1, movie2
) USING (movie1, movie2)
WHERE num_pairs > 50
"""


def similarity_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: int = FOURTH_QUARTER
) -> DataFrame:
    """Store similarities for ratings before ``cutoff``, then refresh them incrementally with the remaining ratings."""
    ratings = _read_ratings(spark, data_dir)
    similarities = StoredSimilarities(spark, scratch_path(spark, "similarity-sums"))
    similarities.refresh(ratings.filter(f"rated_at < {cutoff:d}"), f"before {cutoff}")
    similarities.refresh(
        ratings.filter(f"rated_at >= {cutoff:d} OR rated_at IS NULL"), f"from {cutoff}"
    )
    return similarities.read()


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs with high similarity and support by approximate search, without scoring every pair."""
    return similarity.approx_similar_pairs(_read_ratings(spark, data_dir))


def rating_prediction(
    spark: SparkSession, data_dir: str, cutoff: int = FOURTH_QUARTER
) -> DataFrame:
    """Train on ratings before ``cutoff`` and return predicted and actual ratings for the holdout period."""
    return rating_model.predict_held_out(_read_ratings(spark, data_dir), cutoff)


def learned_recommendations(
    spark: SparkSession, data_dir: str, cutoff: int = FOURTH_QUARTER
) -> DataFrame:
    """Recommend ten unseen movies per user with a model trained on ratings before ``cutoff``."""
    train_df, _ = rating_model.split_by_time(_read_ratings(spark, data_dir), cutoff)
    return TasteModel.fit(train_df).recommend()


def learned_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbours by latent factors, including pairs with no co-ratings."""
    return TasteModel.fit(_read_ratings(spark, data_dir)).similar_movies()


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")
