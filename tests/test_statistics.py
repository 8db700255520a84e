"""Tests for the people, weather and purchase reports."""

from datetime import date
from decimal import Decimal

from tallyloom.operators import people, purchases, weather
from tests.support import assert_rows, rows

NAN = float("nan")


def make_purchases(table, *records):
    return table(
        "purchases",
        [
            (customer, item, amount and Decimal(amount))
            for customer, item, amount in records
        ],
    )


def test_mean_friends_by_age_keeps_null_and_invalid_ages(table):
    people_df = table(
        "age int, friends int",
        [(30, 100), (30, 201), (30, None), (-1, -1), (40, None), (None, 4)],
    )
    assert rows(people.mean_friends_by_age(people_df)) == [
        (None, 4.0),
        (-1, -1.0),
        (30, 150.5),
        (40, None),
    ]


def test_age_bands_have_exact_percentiles(table):
    records = [(20 + i, i + 1) for i in range(10)] + [
        (119, 7),
        (110, 7),
        (120, 1),
        (5, -1),
        (None, 2),
    ]
    bands = people.friends_by_age_band(table("age int, friends int", records))
    assert_rows(bands, [(20, 10, 5.5, 5, 9), (110, 2, 7.0, 7, 7)])


def test_minimum_temperatures(table):
    readings = [
        ("S1", "TMIN", -148.0),
        ("S1", "TMIN", NAN),
        ("S1", "TMAX", -200.0),
        ("S1", "tmin", -300.0),
    ]
    readings += [("S2", "TMIN", 0.25), ("S3", "PRCP", 5.0), ("S4", "TMIN", None)]
    readings += [("S5", "TMIN", NAN), (None, "TMIN", -9999.0)]
    assert_rows(
        weather.min_temperatures(
            table(
                "weather",
                [(station, None, kind, value) for station, kind, value in readings],
            )
        ),
        [
            ("S4", None, None),
            (None, -9999.0, -1767.82),
            ("S1", -148.0, 5.36),
            ("S2", 0.25, 32.05),
            ("S5", NAN, NAN),
        ],
        ordered=True,
    )


def test_frost_spells_span_year_boundary_and_end_at_gaps(table):
    lows = [
        (20231230, 0),
        (20231231, -5),
        (20240101, 8),
        (20240101, -20),
        (20240102, -9999),
        (20240103, -1),
    ]
    lows += [(20230229, -7), (20241301, -7), (240104, -7), (None, -7)]
    assert_rows(
        weather.frost_spells(
            table("weather", [("S", day, "TMIN", float(low)) for day, low in lows])
        ),
        [
            ("S", date(2023, 12, 31), date(2024, 1, 1), 2, -2.0),
            ("S", date(2024, 1, 3), date(2024, 1, 3), 1, -0.1),
        ],
    )


def test_monthly_summary_counts_each_day_once(table):
    readings = [
        (20240101, "TMIN", 10.0),
        (20240101, "TMIN", 90.0),
        (20240102, "TMIN", 30.0),
        (20240201, "TMAX", 55.0),
    ]
    readings += [(20240301, "TMAX", NAN)]
    summary = weather.monthly_summaries(
        table("weather", [("S", *reading) for reading in readings])
    )
    assert_rows(
        summary, [("S", 202401, 2, 1.0, 2.0, None), ("S", 202402, 0, None, None, 5.5)]
    )


def test_total_spent_preserves_cent_precision(table):
    orders = make_purchases(
        table,
        (1, 1, "10.10"),
        (1, None, "20.25"),
        (None, 1, "-5"),
        (3, 1, "473274.17"),
        (4, 1, None),
    )
    assert rows(purchases.total_spent(orders)) == [
        (4, None),
        (None, -5.0),
        (1, 30.35),
        (3, 473274.17),
    ]


def test_tied_customers_get_same_rank_decile_and_cumulative_share(table):
    orders = make_purchases(
        table,
        (1, 1, "50"),
        (2, 1, "20"),
        (3, 1, "20"),
        (4, 1, "10"),
        (5, 1, "0"),
        (None, 1, "99"),
    )
    expected = [
        (1, 50.0, 1, 1, 0.5),
        (2, 20.0, 2, 3, 0.9),
        (3, 20.0, 2, 3, 0.9),
        (4, 10.0, 4, 8, 1.0),
    ]
    assert_rows(purchases.spend_ranking(orders), expected)


def test_approx_spend_percentiles_are_within_rank_error_bound(spark, table):
    orders = spark.range(1, 100_001).selectExpr(
        "xxhash64(id) AS customer_id", "id::decimal(12,2) AS amount_spent"
    )
    estimates = rows(purchases.approx_spend_percentiles(orders))
    assert [row[0] for row in estimates] == [1, 5, 25, 50, 75, 95, 99]
    assert all(
        abs(total - 1000 * percentile) <= 20 and count == 100_000
        for percentile, total, count in estimates
    )
    assert (
        rows(
            purchases.approx_spend_percentiles(
                make_purchases(table, (None, 1, "5"), (1, 1, None))
            )
        )
        == []
    )


def test_bought_together_requires_min_common_paying_customers(table):
    baskets = [
        (customer, item, "1") for customer in (1, 2, 3, None) for item in (7, 8, 8)
    ]
    orders = make_purchases(
        table, *baskets, (4, 7, "1"), (1, 9, "1"), (2, 9, "1"), (3, 9, "-1")
    )
    assert_rows(purchases.bought_together(orders), [(7, 8, 3, 3 / 12**0.5)])
