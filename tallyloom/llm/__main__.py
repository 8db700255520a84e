"""Command-line entry point: ``python -m tallyloom.llm QUERY TABLES OUTPUT``."""

import argparse
from collections.abc import Sequence

from tallyloom.config import JobConfig, job_session
from tallyloom.llm import queries
from tallyloom.sources.tables import write_table

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_ledger,
        queries.url_verdicts,
        queries.line_dedup,
        queries.near_duplicates,
        queries.suffix_dedup,
        queries.nearest_neighbours,
        queries.warc_round_trip,
        queries.byte_bpe_round_trip,
        queries.packed_sequences,
        queries.ring_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query over a directory of tables and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tallyloom.llm", description="Prepare training data on Spark."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "tables",
        help="the folder that holds documents.parquet, pages.parquet or embeddings.parquet",
    )
    parser.add_argument("output", help="where to write; must not exist yet")
    parser.add_argument(
        "--config", metavar="FILE", help="YAML configuration of the Spark session"
    )
    args = parser.parse_args(argv)
    with job_session(JobConfig.load(args.config)) as spark:
        write_table(QUERIES[args.query](spark, args.tables), args.output)


if __name__ == "__main__":
    main()
