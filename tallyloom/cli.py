"""Command-line interface: ``python -m tallyloom JOB``. Use ``--help`` to list the jobs and their options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

import yaml
from pyspark.sql import DataFrame, SparkSession

from tallyloom import jobs
from tallyloom.config import LOG_LEVELS, JobConfig, job_session
from tallyloom.operators.graph.traversal import MAX_HOPS
from tallyloom.operators.incremental import (
    CustomerTotals,
    DailyPartnerTotals,
    LatestRatings,
    StoredSimilarities,
)
from tallyloom.queries import (
    ads,
    books,
    heroes,
    movies,
    people,
    posts,
    purchases,
    similarity,
    weather,
)
from tallyloom.sources import delimited
from tallyloom.sources.headed import load_people
from tallyloom.sources.lines import read_numbered_lines
from tallyloom.sources.tables import write_table
from tallyloom.streaming.ads import LiveCampaignMetrics
from tallyloom.streaming.hashtags import LiveHashtagWindows
from tallyloom.streaming.purchases import LiveCustomerTotals
from tallyloom.streaming.ratings import LivePopularity, LiveSessions
from tallyloom.streaming.weather import LiveDailyRanges, LiveRecordLows

logger = logging.getLogger(__name__)

Results = dict[str, DataFrame]

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ads,
        books,
        heroes,
        movies,
        people,
        posts,
        purchases,
        similarity,
        weather,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

LAYOUTS = {
    "ratings": delimited.RATINGS,
    "movies": delimited.TITLES,
    "weather": delimited.WEATHER,
    "purchases": delimited.PURCHASES,
    "hero_names": delimited.HERO_NAMES,
}

LIVE_REPORTS = {
    "popular-movies": LivePopularity,
    "rating-sessions": LiveSessions,
    "campaign-metrics": LiveCampaignMetrics,
    "customer-totals": LiveCustomerTotals,
    "hashtag-windows": LiveHashtagWindows,
    "record-lows": LiveRecordLows,
    "daily-ranges": LiveDailyRanges,
}

STORED_REPORTS = {
    "daily-partner-totals": DailyPartnerTotals,
    "latest-ratings": LatestRatings,
    "customer-totals": CustomerTotals,
    "similarities": StoredSimilarities,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the process exit code."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        config = configure(options)
    except (OSError, ValueError, yaml.YAMLError) as exc:
        logger.error("Cannot use the configuration %s: %s", options.config, exc)
        return 2
    logging.getLogger(__package__).setLevel(config.log_level)
    logger.debug("Running %s with %s", options.job, config)
    try:
        with job_session(config) as spark:
            for name, result in run_job(spark, config, options).items():
                _output_result(name, result, config, options)
    except Exception as exc:
        logger.error("%s failed: %s", options.job, exc, exc_info=config.debug)
        return 1
    return 0


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the job name and options from ``argv``, which defaults to the process arguments."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--config",
        metavar="FILE",
        help="YAML configuration; options given here override it",
    )
    common_parser.add_argument("--log-level", choices=LOG_LEVELS)
    common_parser.add_argument(
        "--debug",
        action="store_true",
        default=None,
        help="print query plans and full errors",
    )
    common_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the results there as Parquet instead of printing",
    )
    common_parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows of each result to print (default 20)",
    )
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_command(
        name: str, description: str, *path_keys: str
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(
            name, help=description, description=description, parents=[common_parser]
        )
        for key in path_keys:
            job.add_argument(
                f"--{key.replace('_', '-')}",
                metavar="PATH",
                help=f"overrides data_paths.{key}",
            )
        return job

    add_command(
        "popular-movies", "rank movies by their number of ratings", "ratings", "movies"
    )
    job = add_command(
        "similar-movies", "find the ten movies most similar to one", "ratings", "movies"
    )
    job.add_argument(
        "movie_id", type=int, nargs="?", help="default: the most rated movie"
    )
    job.add_argument(
        "--stored",
        metavar="PATH",
        help="answer from what store-similarities wrote, without the ratings",
    )
    job = add_command(
        "store-similarities",
        "publish the similarities of all movies for later lookups",
        "ratings",
    )
    job.add_argument("table", help="where to write; must not exist yet")
    add_command("ad-report", "produce the four advertising reports", "ad_delivery")
    add_command(
        "most-connected-hero",
        "find the hero with most co-appearances",
        "graph",
        "hero_names",
    )
    add_command(
        "least-connected-heroes",
        "list the heroes with fewest co-appearances",
        "graph",
        "hero_names",
    )
    job = add_command(
        "degrees-of-separation", "count the hops between two heroes", "graph"
    )
    job.add_argument("--source", type=int, default=jobs.SOURCE_HERO)
    job.add_argument("--target", type=int, default=jobs.TARGET_HERO)
    job.add_argument("--max-hops", type=int, default=MAX_HOPS)
    add_command("friends-by-age", "average the number of friends by age", "people")
    add_command("min-temperature", "find each station's lowest temperature", "weather")
    add_command("total-spent", "total each customer's spend", "purchases")
    job = add_command("word-count", "count the words of text files", "books")
    job.add_argument("--text", help="count this string instead")
    add_command("hashtags", "pair posts with their hashtags", "posts")
    job = add_command(
        "query", "run a ready-made query over a folder of Parquet tables", "tables"
    )
    job.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    job = add_command("load", "load raw files into a typed Parquet table")
    job.add_argument("kind", choices=[*LAYOUTS, "people"])
    job.add_argument("files", help="a file or a folder of them")
    job.add_argument("table", help="where to write; must not exist yet")
    job = add_command(
        "merge", "merge one delivery into a stored table; repeating it changes nothing"
    )
    job.add_argument("report", choices=STORED_REPORTS)
    job.add_argument(
        "delivery",
        help="Parquet files, or raw CSV files for customer-totals; the path is its identity",
    )
    job.add_argument("table", help="where the table is stored")
    job.add_argument(
        "--opening",
        metavar="PATH",
        help="customer-totals only: Parquet purchases to start from",
    )
    job = add_command(
        "stream", "keep a report current from Parquet files that arrive in a folder"
    )
    job.add_argument("report", choices=LIVE_REPORTS)
    job.add_argument("inbox", help="the folder to watch")
    job.add_argument(
        "table", help="where the report is stored; a later run resumes from there"
    )
    job.add_argument(
        "--interval",
        help='keep running and look for files this often, such as "1 minute"',
    )
    return parser.parse_args(argv)


def configure(options: argparse.Namespace) -> JobConfig:
    """Build the job config. Command-line options override the config file, which overrides the defaults."""
    config = JobConfig.load(options.config)
    overrides = {
        name: value for name, value in vars(options).items() if value is not None
    }
    return dataclasses.replace(
        config,
        data_paths={
            key: overrides.get(key, path) for key, path in config.data_paths.items()
        },
        log_level=overrides.get("log_level", config.log_level),
        debug=overrides.get("debug", config.debug),
    )


def run_job(
    spark: SparkSession, config: JobConfig, options: argparse.Namespace
) -> Results:
    """Run the selected job and return its result DataFrames keyed by name."""
    paths = config.data_paths
    runners: dict[str, Callable[[], DataFrame | Results]] = {
        "popular-movies": lambda: jobs.popular_movies(
            spark, paths["ratings"], paths["movies"], config.encoding
        ),
        "similar-movies": lambda: _run_similar_movies(spark, config, options),
        "store-similarities": lambda: jobs.store_similarities(
            spark, paths["ratings"], options.table
        ),
        "ad-report": lambda: vars(jobs.ad_report(spark, paths["ad_delivery"])),
        "most-connected-hero": lambda: jobs.most_connected_hero(
            spark, paths["graph"], paths["hero_names"]
        ),
        "least-connected-heroes": lambda: jobs.least_connected_heroes(
            spark, paths["graph"], paths["hero_names"]
        ),
        "degrees-of-separation": lambda: jobs.degrees_of_separation(
            spark, paths["graph"], options.source, options.target, options.max_hops
        ),
        "friends-by-age": lambda: jobs.friends_by_age(spark, path=paths["people"]),
        "min-temperature": lambda: jobs.min_temperature(spark, paths["weather"]),
        "total-spent": lambda: jobs.total_spent(spark, paths["purchases"]),
        "word-count": lambda: jobs.word_count(spark, paths["books"], options.text),
        "hashtags": lambda: jobs.hashtags(spark, paths["posts"]),
        "query": lambda: {options.name: QUERIES[options.name](spark, paths["tables"])},
        "load": lambda: _run_load(spark, config, options),
        "merge": lambda: _merge(spark, options),
        "stream": lambda: _run_stream(spark, options),
    }
    result = runners[options.job]()
    return {options.job: result} if isinstance(result, DataFrame) else result


def _run_similar_movies(
    spark: SparkSession, config: JobConfig, options: argparse.Namespace
) -> DataFrame:
    paths = config.data_paths
    if options.stored is None:
        return jobs.similar_movies(
            spark, paths["ratings"], paths["movies"], options.movie_id, config.encoding
        )
    if options.movie_id is None:
        raise ValueError("Name a movie to look up in the stored table.")
    return jobs.look_up_similar_movies(
        spark, options.stored, paths["movies"], [options.movie_id], config.encoding
    )


def _run_load(
    spark: SparkSession, config: JobConfig, options: argparse.Namespace
) -> Results:
    if options.kind == "people":
        return vars(load_people(spark, options.files, options.table))
    layout = LAYOUTS[options.kind]
    if layout is delimited.TITLES:
        layout = dataclasses.replace(layout, encoding=config.encoding)
    return {
        options.kind: delimited.load_delimited(
            spark, options.files, layout, options.table
        )
    }


def _merge(spark: SparkSession, options: argparse.Namespace) -> Results:
    report = STORED_REPORTS[options.report](spark, options.table)
    load_name = options.delivery.rstrip("/")
    match report:
        case DailyPartnerTotals():
            report.add(spark.read.parquet(options.delivery), load_name)
        case LatestRatings():
            report.upsert(spark.read.parquet(options.delivery))
        case StoredSimilarities():
            report.refresh(spark.read.parquet(options.delivery), load_name)
        case CustomerTotals():
            if options.opening:
                report.open_with(spark.read.parquet(options.opening))
            report.merge_files(read_numbered_lines(spark, options.delivery))
    return {options.report: report.read()}


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> Results:
    report = LIVE_REPORTS[options.report](spark, options.table)
    report.start(report.arrivals(options.inbox), options.interval).awaitTermination()
    return {options.report: report.read()}


def _output_result(
    name: str, result: DataFrame, config: JobConfig, options: argparse.Namespace
) -> None:
    if config.debug:
        result.explain("extended")
    if options.output:
        write_table(result, f"{options.output}/{name}")
        logger.info("Wrote %s/%s", options.output, name)
    else:
        print(f"{name}:")
        result.show(options.rows, truncate=False)
