"""Tables maintained by incremental batch loads. Loads are idempotent and safe to retry after an interruption."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by

from tallyloom.operators.ads import COST_TOTALS_SCHEMA, cost_totals, reported_totals
from tallyloom.operators.purchases import customer_totals
from tallyloom.operators.similarity import CO_RATINGS, Thresholds, cosine, rating_cells
from tallyloom.plans.joins import join_summary
from tallyloom.plans.lineage import materialize
from tallyloom.plans.pairs import tiled_join
from tallyloom.sources.delimited import PURCHASES, parse_delimited
from tallyloom.sources.stored_table import (
    Batch,
    MergeOnReadTable,
    TimePartitionedTable,
    add_up,
)
from tallyloom.sources.tables import SCHEMAS


class DailyPartnerTotals:
    """Delivery totals per day and site, partitioned by day so late-arriving data rewrites only affected partitions."""

    _KEYS = ("delivery_date", "site")
    _SCHEMA = f"delivery_date date, site string, row_count bigint, {COST_TOTALS_SCHEMA}"

    def __init__(self, spark: SparkSession, path: str):
        self.table = TimePartitionedTable(
            spark, path, self._SCHEMA, self._KEYS, add_up, period="delivery_date"
        )

    def add(self, delivery: DataFrame, batch_name: str) -> bool:
        """Merge a batch of delivery rows. Skip it and return False if ``batch_name`` was already applied."""
        totals = delivery.groupBy(*self._KEYS).agg(
            count("*").alias("row_count"), *cost_totals()
        )
        return self.table.merge(totals, Batch(batch_name))

    def read(self) -> DataFrame:
        """Return the totals across all applied batches."""
        return self.table.read().select(*self._KEYS, "row_count", *reported_totals())


class LatestRatings:
    """The latest rating per user and movie, with timestamp ties broken by the highest rating."""

    _KEYS = ("user_id", "movie_id")

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeOnReadTable(
            spark, path, SCHEMAS["ratings"], self._KEYS, self._newest
        )

    def upsert(self, ratings: DataFrame) -> None:
        """Upsert a batch. Taking the maximum is idempotent and order-independent, so no batch name is needed."""
        self.table.merge(self._newest(ratings.dropna(subset=self._KEYS), self._KEYS))

    def read(self) -> DataFrame:
        """Return ``user_id, movie_id, rating, rated_at``, one row per user and movie."""
        return self.table.read()

    @staticmethod
    def _newest(ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
        latest_rating = expr("max(struct(rated_at, rating)) AS newest")
        return (
            ratings.groupBy(*keys)
            .agg(latest_rating)
            .select(*keys, "newest.rating", "newest.rated_at")
        )


class CustomerTotals:
    """Purchase counts and spend per customer, initialised from a table and updated incrementally from files."""

    _SCHEMA = "customer_id bigint, purchase_count bigint, total_spent decimal(38,2), from_files bigint"
    _USABLE = "customer_id IS NOT NULL AND amount_spent IS NOT NULL"

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeOnReadTable(
            spark, path, self._SCHEMA, ["customer_id"], add_up
        )

    def open_with(self, purchases: DataFrame) -> bool:
        """Load the initial totals. Skip the load and return False if it was already applied."""
        totals = customer_totals(purchases.filter(self._USABLE)).selectExpr(
            "*", "0L AS from_files"
        )
        return self.table.merge(totals, Batch("opening totals"))

    def merge_files(self, lines: DataFrame) -> None:
        """Merge purchase files given as ``file_name, line_no, line``, skipping files that were already applied.

        The new totals, file names and rejected lines are committed atomically.
        """
        new_lines = lines.join(self.applied_files(), "file_name", "left_anti")
        parsed = materialize(
            parse_delimited(new_lines, PURCHASES, keep=["file_name", "line_no", "line"])
        )
        totals = customer_totals(parsed.filter(self._USABLE)).selectExpr(
            "*", "purchase_count AS from_files"
        )
        journals = {
            "applied_files": parsed.select("file_name").distinct(),
            "rejected_lines": parsed.filter(f"NOT ({self._USABLE})").select(
                "file_name", "line_no", "line"
            ),
        }
        self.table.merge(totals, journals=journals)

    def applied_files(self) -> DataFrame:
        """Return the ``file_name`` of every file applied so far."""
        return self.table.journal("applied_files", "file_name string")

    def rejected_lines(self) -> DataFrame:
        """Return ``file_name, line_no, line`` for lines with a missing or unparseable customer id or amount."""
        return self.table.journal(
            "rejected_lines", "file_name string, line_no bigint, line string"
        )

    def read(self) -> DataFrame:
        """Return the totals with their ``change`` since the initial load: ``inserted``, ``updated`` or ``unchanged``."""
        return self.table.read().selectExpr(
            "customer_id",
            "purchase_count",
            "double(total_spent) AS total_spent",
            "CASE from_files WHEN 0 THEN 'unchanged' WHEN purchase_count THEN 'inserted' ELSE 'updated' END AS change",
        )


class StoredSimilarities:
    """Movie similarity aggregates, updated incrementally without recomputing existing rating pairs.

    Aggregates are stored for all pairs, since any pair may reach the support threshold later. The rating cells from
    every refresh are also stored, because a new rating must be paired with the same user's earlier ratings.
    """

    _KEYS = ("member1", "member2")
    _SCHEMA = (
        "member1 bigint, member2 bigint, support bigint, xy double, xx double, yy double, "
        "last_refresh bigint, last_gain bigint"
    )
    _CELLS = "user_id bigint, movie_id bigint, row_count bigint, rated bigint, total double, squares double"

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeOnReadTable(
            spark, path, self._SCHEMA, self._KEYS, self._add_gains
        )

    def refresh(self, new_ratings: DataFrame, batch_name: str) -> bool:
        """Merge a batch of new ratings. Skip it and return False if ``batch_name`` was already applied."""
        if self.table.has_applied(Batch(batch_name)):
            return False
        new_cells = materialize(rating_cells(new_ratings))
        deltas = CO_RATINGS.totals(
            CO_RATINGS.terms(self._new_meetings(new_cells))
        ).selectExpr(
            "*", f"{self.table.version() + 1}L AS last_refresh", "support AS last_gain"
        )
        return self.table.merge(
            deltas, Batch(batch_name), journals={"cells": new_cells}
        )

    def read(self, support_threshold: int = Thresholds.num_pairs) -> DataFrame:
        """Return pairs above ``support_threshold``. ``previous_num_pairs`` is the support before the latest refresh."""
        version = self.table.version()
        previous_support = expr(f"support - if(last_refresh = {version}, last_gain, 0)")
        return (
            self.table.read(version)
            .filter(f"support > {support_threshold:d}")
            .select(*self._KEYS, cosine(), "support", previous_support)
            .toDF("movie1", "movie2", "score", "num_pairs", "previous_num_pairs")
        )

    def _new_meetings(self, new_cells: DataFrame) -> DataFrame:
        """Return each user's cell pairs with at least one new cell, as structs ``a`` and ``b`` in movie id order."""
        active_users = new_cells.select("user_id").distinct()
        existing_cells = join_summary(
            self.table.journal("cells", self._CELLS),
            active_users,
            "user_id",
            "left_semi",
        )
        combined_cells = materialize(
            existing_cells.selectExpr("*", "false AS is_new").unionByName(
                new_cells.selectExpr("*", "true AS is_new")
            )
        )
        return (
            tiled_join(
                combined_cells.filter("is_new"), combined_cells, "user_id", ["movie_id"]
            )
            .filter(
                "a.movie_id < b.movie_id OR (a.movie_id > b.movie_id AND NOT b.is_new)"
            )
            .selectExpr(
                "if(a.movie_id < b.movie_id, struct(a.*), struct(b.*)) AS a",
                "if(a.movie_id < b.movie_id, struct(b.*), struct(a.*)) AS b",
            )
        )

    @staticmethod
    def _add_gains(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
        return deltas.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in ["support", *CO_RATINGS.sums]),
            F.max("last_refresh").alias("last_refresh"),
            max_by("last_gain", "last_refresh").alias("last_gain"),
        )
