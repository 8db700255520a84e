"""Tests for the CLI and its configuration."""

import subprocess
import sys
from pathlib import Path

import pytest
import yaml

from tallyloom import cli
from tallyloom.config import DEFAULT_DATA_PATHS, JobConfig
from tests.support import rows

PROJECT_ROOT = Path(__file__).parent.parent

RAW_FILES = {
    "ratings": "".join(
        f"{user}\t{movie}\t4\t0\n" for user in range(51) for movie in (1, 2)
    )
    + "99\t1\t4\t0",
    "movies": "1|Old\n2|Two\n1|Café",
    "graph": "1 2\n2 1 3\n3",
    "hero_names": '2 "BUSY BEE"\n3 "LONE WOLF"',
    "weather": "S,20240101,TMIN,-100,,Q",
    "purchases": "1,1,0.10\n1,2,0.20",
    "people": "age,friends\n20,3",
    "books": "To be,\nto",
}


@pytest.fixture
def config_file(tmp_path):
    for name, text in RAW_FILES.items():
        (tmp_path / name).write_text(text, encoding="ISO-8859-1")
    path = tmp_path / "config.yaml"
    data_paths = {name: str(tmp_path / name) for name in RAW_FILES}
    path.write_text(yaml.safe_dump({"data_paths": data_paths, "log_level": "ERROR"}))
    return str(path)


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("popular-movies", [(1, 52, "Café"), (2, 51, "Two")]),
        ("similar-movies 2", [(2, "Two", 1, "Old", pytest.approx(1), 51)]),
        ("most-connected-hero", [(2, "BUSY BEE", 2)]),
        ("least-connected-heroes", [(3, "LONE WOLF", 0)]),
        ("degrees-of-separation --source 1 --target 3", [(1, 3, 2, 1)]),
        ("friends-by-age", [(20, 3.0)]),
        ("min-temperature", [("S", -100.0, 14.0)]),
        ("total-spent", [(1, 0.3)]),
        ("word-count", [("be", 1), ("to", 2)]),
        ("word-count --text Hi", [("hi", 1)]),
    ],
)
def test_jobs_run_from_raw_files(spark, config_file, tmp_path, command, expected):
    assert (
        cli.main(
            [
                *command.split(),
                "--config",
                config_file,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert (
        rows(spark.read.parquet(str(tmp_path / "out" / command.split()[0]))) == expected
    )


def test_stored_similarity_lookup_does_not_require_ratings(
    spark, config_file, tmp_path
):
    store_dir = str(tmp_path / "stored")
    output_dir = str(tmp_path / "out")
    assert cli.main(["store-similarities", store_dir, "--config", config_file]) == 0
    lookup_args = [
        "--stored",
        store_dir,
        "--ratings",
        "absent",
        "--config",
        config_file,
        "--output",
        output_dir,
    ]
    assert (
        cli.main(["similar-movies", *lookup_args]) == 1
        and cli.main(["similar-movies", "2", *lookup_args]) == 0
    )
    assert rows(spark.read.parquet(f"{output_dir}/similar-movies")) == [
        (2, "Two", 1, 1, "Old", pytest.approx(1), 51)
    ]


def test_debug_mode_prints_results_and_query_plan(spark, data_dir, capsys):
    assert (
        cli.main(
            [
                "ad-report",
                "--ad-delivery",
                f"{data_dir}/ad_delivery.parquet",
                "--debug",
                "--rows",
                "2",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in [
            "partners:",
            "costs:",
            "completion:",
            "engagement:",
            "Physical Plan",
        ]
    )


def test_loaded_files_work_as_streaming_source(spark, config_file, tmp_path, capsys):
    assert (
        cli.main(
            ["load", "purchases", str(tmp_path / "purchases"), str(tmp_path / "inbox")]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "stream",
                "customer-totals",
                str(tmp_path / "inbox"),
                str(tmp_path / "totals"),
            ]
        )
        == 0
    )
    assert "|0.3 " in capsys.readouterr().out


def test_merge_is_idempotent(spark, config_file, tmp_path):
    command = [
        "merge",
        "customer-totals",
        str(tmp_path / "purchases"),
        str(tmp_path / "totals"),
    ]
    assert (
        cli.main(command)
        == cli.main([*command, "--output", str(tmp_path / "out")])
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "out/customer-totals"))) == [
        (1, 2, 0.3, "inserted")
    ]


@pytest.mark.parametrize(
    ("report", "source"),
    [
        ("daily-partner-totals", "ad_delivery"),
        ("latest-ratings", "ratings"),
        ("similarities", "ratings"),
    ],
)
def test_merge_accepts_parquet_batches(spark, data_dir, tmp_path, report, source):
    assert (
        cli.main(["merge", report, f"{data_dir}/{source}.parquet", str(tmp_path)]) == 0
    )
    assert not cli.STORED_REPORTS[report](spark, tmp_path).read().isEmpty()


def test_failed_job_logs_cause_and_returns_nonzero_exit_code(spark, tmp_path, caplog):
    assert cli.main(["query", "word_count", "--tables", str(tmp_path)]) == 1
    assert "book_lines.parquet" in caplog.text
    assert cli.main(["word-count", "--config", str(tmp_path / "absent.yaml")]) == 2


def test_config_precedence_is_cli_then_file_then_defaults(config_file):
    assert cli.configure(cli.parse_arguments(["popular-movies"])) == JobConfig()
    args = cli.parse_arguments(
        ["popular-movies", "--config", config_file, "--ratings", "other", "--debug"]
    )
    config = cli.configure(args)
    assert (config.data_paths["ratings"], config.debug, config.log_level) == (
        "other",
        True,
        "ERROR",
    )
    assert config.data_paths["posts"] == DEFAULT_DATA_PATHS["posts"]


def test_example_config_loads_and_unknown_keys_are_rejected():
    assert (
        JobConfig.load(PROJECT_ROOT / "config.example.yaml").data_paths
        == DEFAULT_DATA_PATHS
    )
    with pytest.raises(ValueError, match="ratigns"):
        JobConfig.parse("data_paths: {ratigns: somewhere}")


def test_job_session_applies_config_and_stops_on_failure():
    script = """
from pyspark.sql import SparkSession
from tallyloom.config import JobConfig, job_session

settings = {"spark.master": "local[1]", "spark.ui.enabled": False, "spark.sql.shuffle.partitions": 3}
try:
    with job_session(JobConfig("nightly", settings)) as spark:
        print(spark.sparkContext.appName, spark.conf.get("spark.sql.shuffle.partitions"))
        raise InterruptedError
except InterruptedError:
    print(SparkSession.getActiveSession())
"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=PROJECT_ROOT,
        capture_output=True,
        text=True,
        timeout=120,
    )
    assert result.stdout.split() == ["nightly", "3", "None"]
