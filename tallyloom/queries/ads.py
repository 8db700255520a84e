"""Advertising queries over the table ``ad_delivery``."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyloom import jobs
from tallyloom.learning import click_model
from tallyloom.operators import ads
from tallyloom.operators.incremental import DailyPartnerTotals
from tallyloom.plans.lineage import scratch_path
from tallyloom.sources.tables import read_table, table_path

FOURTH_QUARTER = datetime.date(2024, 10, 1)

TOP_PARTNERS_SQL = """
SELECT site, sum(video_views) / sum(video_completes) AS vcr, sum(video_views) / sum(impressions) AS vtr
FROM ad_delivery WHERE video_completes > 0 AND impressions > 0
GROUP BY site ORDER BY vcr DESC NULLS LAST, vtr DESC NULLS LAST, site NULLS LAST LIMIT 5
"""


def top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five partners by video views per completion, then views per impression."""
    return ads.top_partners(_read_ad_delivery(spark, data_dir))


CAMPAIGN_CTR_CPC_SQL = """
SELECT campaign, site, device,
       100 * sum(clicks) / sum(impressions) AS ctr_pct, sum(actualized_spend)::DOUBLE / sum(clicks) AS cpc,
       sum(impressions)::BIGINT AS total_impressions, sum(clicks)::BIGINT AS total_clicks,
       sum(actualized_spend)::DOUBLE AS total_spend
FROM ad_delivery WHERE clicks > 0 AND impressions > 0 AND actualized_spend > 0
GROUP BY campaign, site, device
"""


def campaign_ctr_cpc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through rate, cost per click and totals by campaign, partner and device."""
    return ads.campaign_costs(_read_ad_delivery(spark, data_dir))


VIDEO_COMPLETION_SQL = """
SELECT campaign, site,
       sum(video_completes)::BIGINT AS total_video_completed, sum(video_views)::BIGINT AS total_video_views,
       100 * sum(video_completes) / sum(video_views) AS completion_percent,
       100 - completion_percent AS not_completed_percent
FROM ad_delivery WHERE video_views > 0 GROUP BY campaign, site
"""


def video_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of completed and incomplete video views by campaign and partner."""
    return ads.video_completion(_read_ad_delivery(spark, data_dir))


CHANNEL_ENGAGEMENT_SQL = """
SELECT channel, sum(engagements) / sum(impressions) AS engagement_rate
FROM ad_delivery WHERE impressions > 0 GROUP BY channel
"""


def channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the engagement rate (engagements per impression) by channel."""
    return ads.channel_engagement(_read_ad_delivery(spark, data_dir))


AD_REPORT_SQL = f"""
SELECT report, campaign, site, device, channel, metric, metric_value::DOUBLE AS metric_value FROM (
    SELECT 'partners' AS report, * FROM ({TOP_PARTNERS_SQL})
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (vcr, vtr))
    UNION ALL BY NAME
    SELECT 'costs' AS report, * FROM ({CAMPAIGN_CTR_CPC_SQL})
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (ctr_pct, cpc, total_impressions, total_clicks, total_spend))
    UNION ALL BY NAME
    SELECT 'completion' AS report, * FROM ({VIDEO_COMPLETION_SQL})
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN
        (total_video_completed, total_video_views, completion_percent, not_completed_percent))
    UNION ALL BY NAME
    SELECT 'engagement' AS report, * FROM ({CHANNEL_ENGAGEMENT_SQL})
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (engagement_rate))
)
"""


def ad_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the partner, cost, completion and engagement reports in one pass, with one row per group and metric."""
    return jobs.ad_report(spark, table_path(data_dir, "ad_delivery")).combined


TOP_PARTNERS_PER_CAMPAIGN_SQL = """
SELECT campaign,
       row_number() OVER (
           PARTITION BY campaign ORDER BY vcr DESC NULLS LAST, vtr DESC NULLS LAST, site NULLS LAST
       )::INT AS rank,
       site, vcr, vtr
FROM (
    SELECT campaign, site, sum(video_views) / sum(video_completes) AS vcr, sum(video_views) / sum(impressions) AS vtr
    FROM ad_delivery WHERE video_completes > 0 AND impressions > 0 GROUP BY campaign, site
) QUALIFY rank <= 5
"""


def top_partners_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five partners for each campaign."""
    return ads.top_partners_per_campaign(_read_ad_delivery(spark, data_dir))


VIDEO_VS_OTHER_ENGAGEMENT_SQL = """
SELECT campaign,
       sum(engagements) FILTER (video) / sum(impressions) FILTER (video) AS video_rate,
       sum(engagements) FILTER (NOT video) / sum(impressions) FILTER (NOT video) AS other_rate,
       CASE WHEN other_rate > 0 THEN video_rate / other_rate END AS lift
FROM (SELECT *, coalesce(regexp_matches(channel, '[Vv][Ii][Dd][Ee][Oo]'), false) AS video FROM ad_delivery)
WHERE impressions > 0 GROUP BY campaign
"""


def video_vs_other_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare engagement rates on video and non-video channels for each campaign."""
    return ads.video_vs_other_engagement(_read_ad_delivery(spark, data_dir))


AD_ROLLUP_SQL = """
SELECT (3 - grouping(campaign) - grouping(site) - grouping(device))::INT AS depth, campaign, site, device,
       sum(impressions)::BIGINT AS total_impressions, sum(clicks)::BIGINT AS total_clicks,
       sum(actualized_spend)::DOUBLE AS total_spend,
       CASE WHEN total_impressions > 0 THEN 100 * sum(clicks) / total_impressions END AS ctr_pct,
       CASE WHEN total_clicks > 0 THEN total_spend / total_clicks END AS cpc
FROM ad_delivery GROUP BY ROLLUP (campaign, site, device) HAVING count(*) > 0
"""


def ad_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delivery totals and unit costs by campaign, partner and device, including the grand total."""
    return ads.cost_rollup(_read_ad_delivery(spark, data_dir))


AD_EXCLUDED_DELIVERY_SQL = """
SELECT report, campaign, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (kept IS NOT TRUE) AS excluded_rows,
       coalesce(sum(impressions) FILTER (kept IS NOT TRUE), 0)::BIGINT AS excluded_impressions,
       coalesce(sum(actualized_spend) FILTER (kept IS NOT TRUE), 0)::DOUBLE AS excluded_spend
FROM (
    SELECT *, 'partners' AS report, video_completes > 0 AND impressions > 0 AS kept FROM ad_delivery
    UNION ALL SELECT *, 'costs', clicks > 0 AND impressions > 0 AND actualized_spend > 0 FROM ad_delivery
    UNION ALL SELECT *, 'completion', video_views > 0 FROM ad_delivery
    UNION ALL SELECT *, 'engagement', impressions > 0 FROM ad_delivery
) GROUP BY report, campaign
"""


def ad_excluded_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows each report filters out per campaign, for reconciling the reports with their input."""
    return ads.excluded_delivery(_read_ad_delivery(spark, data_dir))


CAMPAIGN_DAILY_TREND_SQL = """
SELECT campaign, delivery_date,
       100 * sum(clicks) / sum(impressions) AS ctr_pct, sum(actualized_spend)::DOUBLE / sum(clicks) AS cpc,
       100 * sum(sum(clicks)) OVER week / sum(sum(impressions)) OVER week AS ctr_pct_7d,
       (sum(sum(actualized_spend)) OVER week)::DOUBLE / sum(sum(clicks)) OVER week AS cpc_7d
FROM ad_delivery WHERE delivery_date IS NOT NULL AND clicks > 0 AND impressions > 0 AND actualized_spend > 0
GROUP BY campaign, delivery_date
WINDOW week AS (PARTITION BY campaign ORDER BY delivery_date RANGE INTERVAL 6 DAYS PRECEDING)
"""


def campaign_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling 7-day click-through rate and cost per click for each campaign."""
    return ads.campaign_daily_trend(_read_ad_delivery(spark, data_dir))


AD_DAILY_REFRESH_SQL = """
SELECT delivery_date, site, count(*) AS row_count, sum(impressions)::BIGINT AS total_impressions,
       sum(clicks)::BIGINT AS total_clicks, sum(actualized_spend)::DOUBLE AS total_spend
FROM ad_delivery GROUP BY delivery_date, site
"""


def ad_daily_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = FOURTH_QUARTER
) -> DataFrame:
    """Store daily partner totals for rows reported before ``cutoff``, then incrementally merge the remaining rows."""
    delivery_df = _read_ad_delivery(spark, data_dir)
    before_cutoff = f"reported_at < TIMESTAMP_NTZ '{cutoff.isoformat()}'"
    totals = DailyPartnerTotals(spark, scratch_path(spark, "daily-partner-totals"))
    totals.add(delivery_df.filter(before_cutoff), f"reported before {cutoff}")
    totals.add(
        delivery_df.filter(f"({before_cutoff}) IS NOT TRUE"), f"reported from {cutoff}"
    )
    return totals.read()


def ad_ctr_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = FOURTH_QUARTER
) -> DataFrame:
    """Predict click-through rates for placements on or after ``cutoff`` using a model trained on earlier data."""
    return click_model.predict_held_out(_read_ad_delivery(spark, data_dir), cutoff)


def _read_ad_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_delivery")
