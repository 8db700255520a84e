"""Write WARC archives with revisit records for duplicate payloads, and read them in parallel by byte range.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. It therefore emits every
candidate record with its successor's offset, and pointer jumping selects the candidates that are reachable from the
start of the file.
"""

from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    format_string,
    isnull,
    least,
    length,
    lit,
    lpad,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from tallyloom.llm.rows import utf8
from tallyloom.llm.tasks import Batches, map_batches
from tallyloom.llm.warc_records import RECORD_END, open_range
from tallyloom.plans.joins import fits_broadcast, shuffle_partitions
from tallyloom.plans.lineage import (
    ScratchSpace,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

_RANGE = ["file", "size", "start", "stop"]
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RANGES_PER_TASK = 32
_RECORDS_PER_BATCH = 512
_FIELDS = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": _FIELDS,
        "http_headers": _FIELDS,
        "payload": pa.binary(),
    }
)


def write_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row to ``output_dir``, which must not exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id (nulls last) is written as
    a response and the others as revisits that refer to it. Rows identical in all three columns count as the same page
    and produce identical records. A null html or url is written as empty, whitespace and control characters in a url
    are percent-encoded, and other columns are ignored. Spark's text writer names and commits the files, so they end
    in ``.txt`` and task retries do not create duplicate output.
    """
    df = pages.select(
        col("page_id").cast("long"), col("url"), utf8("html").alias("payload")
    )
    df = df.withColumn("sha1", sha1("payload"))
    df = df.withColumn(
        "name", expr("md5(concat_ws(' ', sha1, ifnull(string(page_id), ''), url))")
    )
    page_key = struct(isnull("page_id").alias("unnumbered"), "page_id", "name")
    with ScratchSpace(free_shuffles=True) as scratch:
        originals, original_count = materialize_with_count(
            scratch.keep,
            df.filter(length("payload") >= min_revisit_bytes)
            .select("sha1", page_key.alias("identity"))
            .groupBy("sha1")
            .agg(F.min("identity").alias("original"), count("*").alias("copies"))
            .filter("copies > 1"),
        )
        if fits_broadcast(originals, original_count, payload_bytes=128):
            originals = broadcast(originals)
        df = df.join(originals, "sha1", "left")
        record = _serialize_record(
            coalesce(page_key != col("original"), lit(False)),
            captured_at or datetime.now(UTC),
        )
        df.select(record).write.text(output_dir, lineSep=RECORD_END.decode())


def read_records(
    spark: SparkSession, path: str, range_bytes: int = 16 << 20
) -> DataFrame:
    """Read every record of the archives at ``path`` as ``file, offset, headers, http_headers, payload``.

    Files may be uncompressed or gzipped per record, and are split into ranges of ``range_bytes``. Empty files and
    directories yield no rows. If a file's record chain breaks before EOF, the job fails with an error naming the file.
    """
    if range_bytes < 1:
        raise ValueError("range_bytes must be at least 1.")
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS file", "length AS size")
        .filter("size > 0")
    )
    ranges = files.withColumn(
        "start", expr(f"explode(sequence(0L, size - 1, {range_bytes}L))")
    )
    ranges = ranges.withColumn("stop", least(col("start") + range_bytes, "size"))
    with ScratchSpace() as scratch:
        ranges, stats = materialize_with_metrics(
            scratch.keep, ranges, count="count(*)", hops=f"max(start) DIV {range_bytes}"
        )
        num_partitions = max(
            1,
            min(stats["count"], shuffle_partitions(spark)),
            stats["count"] // _RANGES_PER_TASK,
        )
        candidates = scratch.keep(
            map_batches(
                ranges.repartitionByRange(num_partitions, "file", "start"),
                _scan,
                "file string, size long, start long, stop long, offset long, successor long, exit long",
            )
        )
        entries = _find_entry_offsets(ranges, candidates, stats["hops"] or 0, scratch)
        entries = entries.selectExpr(
            "file", f"offset - offset % {range_bytes} AS start", "offset AS entry"
        )
        links = candidates.groupBy("file", "start").agg(
            sort_array(collect_list(struct("offset", "successor"))).alias("links")
        )
        ranges_to_read = materialize(
            ranges.join(entries, ["file", "start"]).join(
                links, ["file", "start"], "left"
            )
        )
    return map_batches(
        ranges_to_read.repartitionByRange(num_partitions, "file", "start"),
        _read,
        "file string, offset long, headers map<string, string>, http_headers map<string, string>, payload binary",
    )


def read_pages(
    spark: SparkSession, path: str, range_bytes: int = 16 << 20
) -> DataFrame:
    """Read responses and revisits as ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``.

    Size and digest (base32 SHA-1) describe the full payload. They are computed for responses and taken from the
    headers for revisits, whose ``payload`` is null. The ids are null in archives not written by ``write_pages``.
    """
    records = read_records(spark, path, range_bytes).withColumn(
        "record_type", col("headers")["warc-type"]
    )
    is_response = col("record_type") == "response"
    declared_bytes = col("http_headers")["content-length"].try_cast("long")
    declared_digest = substring_index(col("headers")["warc-payload-digest"], ":", -1)
    return (
        records.filter("record_type IN ('response', 'revisit')")
        .withColumn("sha1", sha1("payload"))
        .select(
            expr("try_cast(headers['page-id'] AS long) AS page_id"),
            expr("nullif(headers['warc-target-uri'], '') AS url"),
            "record_type",
            expr("try_cast(headers['refers-to-page-id'] AS long) AS refers_to"),
            when(is_response, length("payload"))
            .otherwise(declared_bytes)
            .alias("payload_bytes"),
            when(is_response, _base32("sha1"))
            .otherwise(declared_digest)
            .alias("payload_digest"),
            when(is_response, col("payload")).alias("payload"),
        )
    )


def _serialize_record(is_revisit: Column, captured_at: datetime) -> Column:
    """Serialize a WARC record without its trailing line breaks, omitting headers with null values."""
    http_header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    body = when(is_revisit, lit("")).otherwise(col("payload").cast("string"))
    block = concat(format_string(http_header_template, length("payload")), body)
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("name"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _escape_header_url(coalesce("url", lit(""))),
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32("sha1")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original.name")),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("original.page_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    header_lines = (
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), block)


def _record_id(md5_col: str) -> Column:
    """Format an MD5 hex digest as a name-based UUID URN, setting the version and variant digits."""
    return regexp_replace(
        md5_col, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_header_url(url: Column) -> Column:
    def percent_encode(part: Column) -> Column:
        return when(
            F.ascii(part) <= 0x20, format_string("%%%02X", F.ascii(part))
        ).otherwise(part)

    return array_join(
        transform(
            regexp_extract_all(url, lit(r"[\x00-\x20]|[^\x00-\x20]+"), 0),
            percent_encode,
        ),
        "",
    )


def _base32(sha1_col: str) -> Column:
    """Convert a 40-digit SHA-1 hex digest to RFC 4648 base32, ten hex digits at a time."""
    chunks = (
        lpad(conv(substring(sha1_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(
        concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _find_entry_offsets(
    ranges: DataFrame, candidates: DataFrame, max_hops: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``file, offset`` of the first real record boundary in each range.

    Uses pointer jumping: each iteration doubles the number of ranges that a jump spans.
    """
    reachable = ranges.filter("start = 0").selectExpr("file", "start AS offset")
    jumps = candidates.filter("exit < size").select("file", "offset", "exit")
    jumps = jumps.join(
        reachable.union(jumps.select("file", "exit").distinct()),
        ["file", "offset"],
        "left_semi",
    )
    for iteration in range(max_hops.bit_length()):
        if iteration:
            next_jumps = jumps.toDF("file", "exit", "further")
            jumps = jumps.join(next_jumps, ["file", "exit"]).selectExpr(
                "file", "offset", "further AS exit"
            )
        jumps = scratch.keep(jumps)
        reachable = scratch.keep(
            reachable.union(
                reachable.join(jumps, ["file", "offset"]).select("file", "exit")
            )
        )
    return reachable


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's successor in the same range, or its own index if there is none."""
    indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _scan(batches: Batches) -> Batches:
    """Yield candidate records with the offset at which their chain exits the range, or null if the chain breaks."""
    for batch in batches:
        for row_index, row in enumerate(batch.to_pylist()):
            with open_range(row["file"], row["start"], row["stop"]) as byte_range:
                offsets, successors = (
                    np.array(list(byte_range.candidates()), np.int64).reshape(-1, 2).T
                )
            tail_indices = _successor_indices(offsets, successors)
            for _ in range(len(offsets).bit_length()):
                tail_indices = tail_indices[tail_indices]
            exit_offsets = pa.array(
                successors[tail_indices], mask=successors[tail_indices] < row["stop"]
            )
            range_columns = {
                name: pa.repeat(batch[name][row_index], len(offsets)) for name in _RANGE
            }
            yield pa.record_batch(
                range_columns
                | {"offset": offsets, "successor": successors, "exit": exit_offsets}
            )


def _read(batches: Batches) -> Batches:
    for batch in batches:
        for row_index, row in enumerate(batch.drop_columns("links").to_pylist()):
            links = batch["links"][row_index : row_index + 1].flatten()
            chain = _follow_record_chain(
                links.field("offset").to_numpy(),
                links.field("successor").to_numpy(),
                row["entry"],
            )
            if (chain_end := chain[-1][1] if chain else row["entry"]) < row["stop"]:
                raise ValueError(
                    f"{row['file']} has no whole WARC record at byte {chain_end}."
                )
            with open_range(row["file"], row["start"], row["stop"]) as byte_range:
                for batch_start in range(0, len(chain), _RECORDS_PER_BATCH):
                    records = [
                        {
                            "file": row["file"],
                            "offset": offset,
                            **byte_range.record(offset, successor)._asdict(),
                        }
                        for offset, successor in chain[
                            batch_start : batch_start + _RECORDS_PER_BATCH
                        ]
                    ]
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _follow_record_chain(
    offsets: np.ndarray, successors: np.ndarray, entry_offset: int
) -> list[tuple[int, int]]:
    """Return ``(offset, successor)`` for each candidate in a range that is reachable from ``entry_offset``."""
    reachable = offsets == entry_offset
    jumps = _successor_indices(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        reachable[jumps[reachable]] = True
        jumps = jumps[jumps]
    return list(
        zip(offsets[reachable].tolist(), successors[reachable].tolist(), strict=True)
    )
