"""YAML job configuration and Spark session setup."""

import dataclasses
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Self

import yaml
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

from tallyloom.sources.delimited import TITLES

LOG_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")

# Defaults for sessions created by job_session; the config file can override them.
DEFAULT_SPARK_SETTINGS = {
    # Clean up unreferenced checkpoints so that iterative and streaming jobs do not fill shared storage.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep streaming state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Generate identical code across iterations so that it is compiled once and reused from the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Iterative jobs block on observed metrics, which arrive as listener events; a full queue would drop them.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Capturing the Python call site costs milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DEFAULT_DATA_PATHS = {
    "ratings": "data/ratings.tsv",
    "movies": "data/titles.txt",
    "ad_delivery": "data/ad_delivery.parquet",
    "graph": "data/hero_graph.txt",
    "hero_names": "data/hero_names.txt",
    "weather": "data/weather.csv",
    "purchases": "data/purchases.csv",
    "people": "data/people.csv",
    "books": "data/books.txt",
    "posts": "data/posts.parquet",
    "tables": "data",
}


@dataclasses.dataclass(frozen=True)
class JobConfig:
    """Input paths and session settings for a job. All fields have defaults."""

    app_name: str = "tallyloom"
    spark_settings: Mapping[str, str | int | float | bool] = dataclasses.field(
        default_factory=dict
    )
    data_paths: Mapping[str, str] = dataclasses.field(
        default_factory=DEFAULT_DATA_PATHS.copy
    )
    encoding: str = TITLES.encoding
    log_level: str = "INFO"
    debug: bool = False

    def __post_init__(self) -> None:
        if self.log_level not in LOG_LEVELS:
            raise ValueError(
                f"log_level must be one of {', '.join(LOG_LEVELS)}, but is {self.log_level!r}."
            )

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a YAML config file (see ``config.example.yaml``), or return the defaults if ``path`` is None."""
        return (
            cls() if path is None else cls.parse(Path(path).read_text(encoding="utf-8"))
        )

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a configuration from YAML text. Unknown keys raise an error so that typos are not silently ignored."""
        raw_config = yaml.safe_load(text) or {}
        spark_config = raw_config.pop("spark_config", None) or {}
        paths = raw_config.pop("data_paths", None) or {}
        _validate_config_keys(raw_config, {"encoding", "log_level", "debug"})
        _validate_config_keys(spark_config, {"app_name", "config"})
        _validate_config_keys(paths, set(DEFAULT_DATA_PATHS))
        return cls(
            app_name=spark_config.get("app_name", cls.app_name),
            spark_settings=spark_config.get("config") or {},
            data_paths=DEFAULT_DATA_PATHS | paths,
            **raw_config,
        )


@contextmanager
def job_session(config: JobConfig) -> Iterator[SparkSession]:
    """Start the configured Spark session and stop it on exit, even on failure.

    If a session is already active, the caller owns it; it is reused unchanged and left running.
    """
    active_session = _get_active_session()
    if active_session is not None:
        yield active_session
        return
    settings = {**DEFAULT_SPARK_SETTINGS, **config.spark_settings}
    spark = (
        SparkSession.builder.appName(config.app_name).config(map=settings).getOrCreate()
    )
    try:
        yield spark
    finally:
        spark.stop()


def _get_active_session() -> SparkSession | None:
    try:
        return SparkSession.active()
    except PySparkRuntimeError:
        return None


def _validate_config_keys(
    section: Mapping[str, object], allowed_keys: set[str]
) -> None:
    unknown_keys = sorted(set(section) - allowed_keys)
    if unknown_keys:
        raise ValueError(f"Unknown configuration key(s): {', '.join(unknown_keys)}.")
