"""Advertising reports built from ad delivery data.

A placement is identified by ``campaign``, ``site`` (the partner), ``device`` and ``channel``. Grouping keys are matched
exactly, and nulls form their own group. Every rate is an unrounded ratio of sums, not a mean of ratios.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lit,
    struct,
    unix_date,
    when,
)

from tallyloom.functions.numbers import ratio
from tallyloom.plans.lineage import checkpoint
from tallyloom.plans.ranking import top_per_group

PLACEMENT_KEYS = ("campaign", "site", "device", "channel")
MEASURES = (
    "impressions",
    "clicks",
    "actualized_spend",
    "engagements",
    "video_views",
    "video_completes",
)
COST_TOTALS = {
    "impressions": "total_impressions",
    "clicks": "total_clicks",
    "actualized_spend": "total_spend",
}
COST_TOTALS_SCHEMA = (
    "total_impressions bigint, total_clicks bigint, total_spend decimal(38,2)"
)

# Measures that must all be positive for a row to be included in a report. Other rows are excluded from all its totals.
REQUIRED_MEASURES = {
    "partners": ("video_completes", "impressions"),
    "costs": ("clicks", "impressions", "actualized_spend"),
    "completion": ("video_views",),
    "engagement": ("impressions",),
}

# Grouping keys for each report.
REPORT_KEYS = {
    "partners": ("site",),
    "costs": ("campaign", "site", "device"),
    "completion": ("campaign", "site"),
    "engagement": ("channel",),
}

TOP_PARTNERS = 5
TRAILING_DAYS = 7


def report_filter(report: str) -> Column:
    """Return the predicate that selects the rows included in the named report."""
    return expr(_report_filter_sql(report))


def cost_totals() -> list[Column]:
    """Return the ``total_impressions``, ``total_clicks`` and ``total_spend`` aggregates. Spend is exact to the cent."""
    return [
        expr(f"sum({measure}) AS {alias}") for measure, alias in COST_TOTALS.items()
    ]


def reported_totals() -> list[Column]:
    """Return the cost total columns for report output, with spend cast to double."""
    return [
        expr("total_impressions"),
        expr("total_clicks"),
        expr("double(total_spend) AS total_spend"),
    ]


def unit_costs() -> list[Column]:
    """Return click-through rate (percent) and cost per click columns, derived from the cost totals."""
    return [
        ratio("total_clicks", "total_impressions", scale=100).alias("ctr_pct"),
        ratio("total_spend", "total_clicks").alias("cpc"),
    ]


def top_partners(delivery: DataFrame, limit: int = TOP_PARTNERS) -> DataFrame:
    """Return the top sites by ``vcr`` (video views per completion), then by ``vtr`` (views per impression).

    ``vcr`` is the inverse of a completion rate, so the partner with the lowest completion rate ranks first.
    """
    return _build_partners_report(_aggregate_measures(delivery, "partners"), limit)


def top_partners_per_campaign(
    delivery: DataFrame, limit: int = TOP_PARTNERS
) -> DataFrame:
    """Return the top sites within each campaign, ranked as in ``top_partners``."""
    ratios = _aggregate_measures(delivery, "partners", "campaign").select(
        "campaign", "site", *_video_ratios()
    )
    return top_per_group(ratios, ["campaign"], _partner_order(), limit).select(
        "campaign", "rank", "site", "vcr", "vtr"
    )


def campaign_costs(delivery: DataFrame) -> DataFrame:
    """Return click-through rate, cost per click and totals per campaign, site and device, highest rate first."""
    return _sort_report(
        "costs", _build_costs_report(_aggregate_measures(delivery, "costs"))
    )


def video_completion(delivery: DataFrame) -> DataFrame:
    """Return the video completion percentage per campaign and site, lowest first. It is not clamped to 0-100."""
    return _sort_report(
        "completion",
        _build_completion_report(_aggregate_measures(delivery, "completion")),
    )


def channel_engagement(delivery: DataFrame) -> DataFrame:
    """Return engagements per impression for each channel, highest first."""
    return _sort_report(
        "engagement",
        _build_engagement_report(_aggregate_measures(delivery, "engagement")),
    )


def video_vs_other_engagement(delivery: DataFrame) -> DataFrame:
    """Return each campaign's engagement rates on video and non-video channels, and their ratio (``lift``).

    A video channel is one whose name contains "video", ignoring case.
    """
    return (
        delivery.filter(report_filter("engagement"))
        .withColumn("is_video", expr("coalesce(channel RLIKE '(?i)video', false)"))
        .groupBy("campaign")
        .agg(
            ratio(
                "sum(if(is_video, engagements, NULL))",
                "sum(if(is_video, impressions, NULL))",
            ).alias("video_rate"),
            ratio(
                "sum(if(is_video, NULL, engagements))",
                "sum(if(is_video, NULL, impressions))",
            ).alias("other_rate"),
        )
        .withColumn("lift", ratio("video_rate", "other_rate"))
    )


def cost_rollup(delivery: DataFrame) -> DataFrame:
    """Roll up totals and unit costs over all rows at each ``depth``: overall, campaign, site and device."""
    keys = ["campaign", "site", "device"]
    # Pre-aggregate to the finest grain, because a rollup duplicates each input row once per level.
    base_totals = delivery.groupBy(*keys).agg(*_sum_exprs(COST_TOTALS))
    depth = expr(f"{len(keys)} - bit_count(grouping_id()) AS depth")
    return (
        base_totals.rollup(*keys)
        .agg(depth, *cost_totals())
        .select("depth", *keys, *reported_totals(), *unit_costs())
    )


def excluded_delivery(delivery: DataFrame) -> DataFrame:
    """Return the included row count and the excluded rows, impressions and spend per report and campaign."""

    def build_reconciliation(report: str) -> Column:
        is_excluded = ~coalesce(report_filter(report), lit(False))
        return struct(
            lit(report).alias("report"),
            count_if(report_filter(report)).alias("kept_rows"),
            count_if(is_excluded).alias("excluded_rows"),
            F.sum(when(is_excluded, col("impressions"))).alias("impressions"),
            F.sum(when(is_excluded, col("actualized_spend"))).alias("spend"),
        )

    return (
        delivery.groupBy("campaign")
        .agg(array(*map(build_reconciliation, REQUIRED_MEASURES)).alias("reports"))
        .selectExpr("campaign", "inline(reports)")
        .selectExpr(
            "report",
            "campaign",
            "kept_rows",
            "excluded_rows",
            "coalesce(impressions, 0) AS excluded_impressions",
            "double(coalesce(spend, 0)) AS excluded_spend",
        )
    )


def campaign_daily_trend(delivery: DataFrame) -> DataFrame:
    """Return each campaign's unit costs per day and over a rolling window of seven calendar days ending that day."""
    # The window runs over daily totals, so even the largest campaign's partition has only one row per day.
    window = (
        Window.partitionBy("campaign")
        .orderBy(unix_date("delivery_date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    return (
        delivery.filter(report_filter("costs"))
        .filter("delivery_date IS NOT NULL")
        .groupBy("campaign", "delivery_date")
        .agg(*cost_totals())
        .withColumns(
            {
                f"week_{name}": F.sum(f"total_{name}").over(window)
                for name in ("impressions", "clicks", "spend")
            }
        )
        .select(
            "campaign",
            "delivery_date",
            *unit_costs(),
            ratio("week_clicks", "week_impressions", scale=100).alias("ctr_pct_7d"),
            ratio("week_spend", "week_clicks").alias("cpc_7d"),
        )
    )


@dataclass(frozen=True)
class AdReports:
    """The four reports of the advertising batch job, each with its own schema and sort order.

    ``combined`` holds all four in long format, with one row per report, group and metric, and nulls for unused keys.
    """

    partners: DataFrame
    costs: DataFrame
    completion: DataFrame
    engagement: DataFrame
    combined: DataFrame


def ad_reports(delivery: DataFrame) -> AdReports:
    """Build all four reports with one scan and one shuffle. A row contributes to every report it qualifies for."""
    report_tags_sql = ", ".join(
        f"if({_report_filter_sql(report)}, '{report}', NULL)" for report in REPORT_KEYS
    )
    group_keys = [
        when(
            col("report").isin(
                [name for name, keys in REPORT_KEYS.items() if key in keys]
            ),
            col(key),
        ).alias(key)
        for key in PLACEMENT_KEYS
    ]
    totals = checkpoint(
        delivery.selectExpr(
            "*", f"stack({len(REPORT_KEYS)}, {report_tags_sql}) AS report"
        )
        .filter("report IS NOT NULL")
        .groupBy("report", *group_keys)
        .agg(*_sum_exprs(MEASURES))
    )
    partners, costs, completion, engagement = (
        totals.filter(f"report = '{report}'") for report in REPORT_KEYS
    )
    reports = {
        "partners": _build_partners_report(partners, TOP_PARTNERS),
        "costs": _build_costs_report(costs),
        "completion": _build_completion_report(completion),
        "engagement": _build_engagement_report(engagement),
    }
    combined = reduce(
        DataFrame.unionByName,
        (_unpivot_report(name, df) for name, df in reports.items()),
    )
    return AdReports(
        **{name: _sort_report(name, df) for name, df in reports.items()},
        combined=combined,
    )


def _report_filter_sql(report: str) -> str:
    return " AND ".join(f"{measure} > 0" for measure in REQUIRED_MEASURES[report])


def _sum_exprs(measures: Iterable[str]) -> list[Column]:
    return [expr(f"sum({measure}) AS {measure}") for measure in measures]


def _aggregate_measures(
    delivery: DataFrame, report: str, *extra_keys: str
) -> DataFrame:
    """Apply a report's filter and sum the available measures by its keys. Spark prunes the unused measures."""
    measures = [column for column in delivery.columns if column.lower() in MEASURES]
    return (
        delivery.filter(report_filter(report))
        .groupBy(*extra_keys, *REPORT_KEYS[report])
        .agg(*_sum_exprs(measures))
    )


def _build_partners_report(totals: DataFrame, limit: int) -> DataFrame:
    return (
        totals.select("site", *_video_ratios()).orderBy(*_partner_order()).limit(limit)
    )


def _build_costs_report(totals: DataFrame) -> DataFrame:
    return totals.withColumnsRenamed(COST_TOTALS).select(
        *REPORT_KEYS["costs"], *unit_costs(), *reported_totals()
    )


def _build_completion_report(totals: DataFrame) -> DataFrame:
    keys = REPORT_KEYS["completion"]
    return (
        totals.selectExpr(
            *keys,
            "video_completes AS total_video_completed",
            "video_views AS total_video_views",
        )
        .withColumn(
            "completion_percent",
            ratio("total_video_completed", "total_video_views", scale=100),
        )
        .withColumn("not_completed_percent", expr("100 - completion_percent"))
    )


def _build_engagement_report(totals: DataFrame) -> DataFrame:
    return totals.select(
        "channel", ratio("engagements", "impressions").alias("engagement_rate")
    )


def _sort_report(report: str, df: DataFrame) -> DataFrame:
    """Sort a report by its metrics, breaking ties by its grouping keys."""
    sort_orders = {
        "partners": _partner_order,
        "costs": lambda: [desc("ctr_pct"), "cpc"],
        "completion": lambda: [desc("not_completed_percent")],
        "engagement": lambda: [desc("engagement_rate")],
    }
    return df.orderBy(*sort_orders[report](), *REPORT_KEYS[report])


def _video_ratios() -> list[Column]:
    return [
        ratio("video_views", "video_completes").alias("vcr"),
        ratio("video_views", "impressions").alias("vtr"),
    ]


def _partner_order() -> list[Column]:
    return [desc("vcr"), desc("vtr"), asc_nulls_last("site")]


def _unpivot_report(report: str, df: DataFrame) -> DataFrame:
    keys = [
        key if key in df.columns else f"string(NULL) AS {key}" for key in PLACEMENT_KEYS
    ]
    metrics_sql = ", ".join(
        f"'{column}', double({column})"
        for column in df.columns
        if column not in PLACEMENT_KEYS
    )
    return df.selectExpr(
        f"'{report}' AS report",
        *keys,
        f"explode(map({metrics_sql})) AS (metric, metric_value)",
    )
