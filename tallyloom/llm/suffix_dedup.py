"""Exact substring deduplication using a distributed, depth-limited radix sort of all suffixes.

Suffixes are sorted only on their first ``window`` bytes, so the groups that remain tied are exactly the repeated
windows. The leading digit of the sort is a window's anchor (see ``suffixes.find_anchor_runs``), because about thirty
adjacent suffixes share it and can be shuffled as a single run of bytes:

1. Count runs by anchor, without their bytes. A run with a unique anchor cannot contain a duplicate of a window in
   another run, which filters out most of a corpus.
2. Fetch the bytes of the remaining runs and repartition by anchor; each task then radix-sorts their suffixes. Runs
   overlap, so in a heavily duplicated corpus they total four times its size. They are sorted in passes, each over a
   subset of the anchors, to limit the runs on disk at any time to roughly the size of the corpus.
3. Anchors with too many runs are salted in step 2. The first occurrences from each salt are compared again, this time
   partitioned by their full content.

Hashes are used only for partitioning. Byte comparison decides what is removed.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    length,
    struct,
    when,
    xxhash64,
)

from tallyloom.llm import arrays
from tallyloom.llm.rows import DOCUMENT_KEY, with_document_key, unnest_columns, utf8
from tallyloom.llm.suffixes import find_anchor_runs, find_first_prefix_match
from tallyloom.llm.tasks import Batches, map_batches, split_batches
from tallyloom.plans.joins import join_summary, shuffle_partitions
from tallyloom.plans.lineage import ScratchSpace, materialize_with_metrics

_SORT_SLICE_BYTES = 1 << 18
_CUT_TYPE = (
    "struct<text string, kept_bytes binary, spans array<struct<start int, stop int>>>"
)
_CUT_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "kept_bytes": pa.binary(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
    }
)


def remove_repeated_spans(
    docs: DataFrame, window: int = 100, group_runs: int = 4096
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring of UTF-8 text that also starts earlier in the corpus.

    Matches never cross documents, may overlap, and are all evaluated against the original input. Returns the rows with:

    - ``spans``: the maximal removed byte ranges ``[start, stop)``, along with ``n_bytes`` and ``n_removed``;
    - ``kept_bytes``: the exact remaining bytes;
    - ``text``: the remaining text, dropping any characters split by a span boundary.

    A null text stays null and has no bytes. A text shorter than a window is unchanged, and a very long one is
    distributed across all tasks like any other. See the ``rows`` module for how ids, ties and other columns are handled.

    Args:
        group_runs: approximate number of runs per anchor that a task sorts together. Does not affect the result.
    """
    if window < 1 or group_runs < 1:
        raise ValueError("window and group_runs must be at least 1.")
    keyed = with_document_key(docs)
    texts = keyed.select(
        *DOCUMENT_KEY,
        xxhash64(*DOCUMENT_KEY).alias("owner"),
        utf8("row.text").alias("bytes"),
    )
    with ScratchSpace(free_shuffles=True) as scratch:
        candidates, metrics = materialize_with_metrics(
            scratch.keep,
            _find_candidate_runs(texts, window, group_runs),
            run_bytes="sum(run_bytes)",
        )
        passes = (
            _with_run_bytes(subset, texts, window)
            for subset in _partition_runs(candidates, metrics["run_bytes"], texts)
        )
        spans = reduce(
            DataFrame.union,
            (scratch.keep(_find_repeated_windows(runs, window)) for runs in passes),
        )
        scratch.release(candidates)
        cross_salt_spans = _find_repeated_windows(
            _explode_windows(spans.filter("NOT repeated"), window), window
        )
        repeated = spans.filter("repeated").union(cross_salt_spans)
        spans_by_doc = repeated.groupBy(*DOCUMENT_KEY).agg(
            collect_set(struct("start", "stop")).alias("covers")
        )
        spans_by_doc = scratch.retain(scratch.keep(spans_by_doc))

    remove_spans_udf = arrow_udf(_remove_spans_batch, _CUT_TYPE).asNondeterministic()
    affected_text = when(col("covers").isNotNull(), utf8("row.text"))
    deduped = keyed.join(spans_by_doc, DOCUMENT_KEY, "left").withColumn(
        "cut", remove_spans_udf(affected_text, "covers")
    )
    n_bytes = length(utf8("row.text")).cast("long")
    kept_bytes = coalesce("cut.kept_bytes", utf8("row.text"))
    results = {
        "text": coalesce("cut.text", "row.text"),
        "kept_bytes": kept_bytes,
        "spans": col("cut.spans"),
        "n_bytes": n_bytes,
        "n_removed": n_bytes - length(kept_bytes),
    }
    return unnest_columns(deduped, results)


def _find_candidate_runs(texts: DataFrame, window: int, group_runs: int) -> DataFrame:
    """Return ``owner, runs, run_bytes``: each text's runs that may contain a duplicate, keyed by anchor and salt."""
    runs = map_batches(
        texts.select("owner", "bytes"),
        partial(_find_runs, window=window),
        "owner long, start int, windows int, anchor long, recurs boolean",
    )
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(F.expr("sum(if(recurs, 2, 1)) AS times"))
        .filter("times > 1")
    )
    salt_counts = repeated_anchors.select(
        "anchor", ceil(col("times") / group_runs).cast("int").alias("salts")
    )
    salted_key = F.expr("xxhash64(anchor, pmod(xxhash64(owner, start), salts)) AS key")
    run = struct("start", "windows", salted_key, F.expr("salts > 1 AS salted"))
    run_bytes = F.expr(f"sum(windows + {window - 1:d}) AS run_bytes")
    return (
        join_summary(runs, salt_counts, "anchor")
        .groupBy("owner")
        .agg(collect_set(run).alias("runs"), run_bytes)
    )


def _partition_runs(
    candidates: DataFrame, run_bytes: int | None, texts: DataFrame
) -> list[DataFrame]:
    """Split candidate runs by key into the fewest subsets that are each at most about the byte size of ``texts``."""
    n_passes = (
        math.ceil(run_bytes / texts.selectExpr("sum(length(bytes))").first()[0])
        if run_bytes
        else 1
    )
    filter_exprs = (
        f"filter(runs, run -> pmod(run.key, {n_passes}) = {i}) AS runs"
        for i in range(n_passes)
    )
    return [
        candidates.selectExpr("owner", expr).filter("size(runs) > 0")
        for expr in filter_exprs
    ]


def _with_run_bytes(candidates: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Return ``doc, variant, start, key, salted, bytes`` for each candidate run."""
    return map_batches(
        texts.join(candidates, "owner").drop("owner"),
        partial(_fetch_runs, window=window),
        "doc long, variant long, start int, key long, salted boolean, bytes binary",
    )


def _explode_windows(spans: DataFrame, window: int) -> DataFrame:
    """Explode ``spans`` into one run per window, keyed by content hash."""
    return (
        spans.withColumn(
            "step", F.expr(f"explode(sequence(0, stop - start - {window}))")
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "start + step AS start",
            f"substring(bytes, step + 1, {window}) AS bytes",
        )
        .selectExpr(
            "xxhash64(bytes) AS key", "false AS salted", *DOCUMENT_KEY, "start", "bytes"
        )
    )


def _find_repeated_windows(runs: DataFrame, window: int) -> DataFrame:
    """Return spans of windows that duplicate an earlier one with the same key, plus the other spans of salted runs."""
    return map_batches(
        runs.repartition(
            shuffle_partitions(runs.sparkSession), "key"
        ).sortWithinPartitions("key", *DOCUMENT_KEY, "start"),
        partial(_sort_partition, window=window),
        "doc long, variant long, start int, stop int, repeated boolean, bytes binary",
    )


def _find_runs(batches: Batches, window: int) -> Batches:
    for batch in split_batches(batches, "bytes"):
        runs = find_anchor_runs(*arrays.flatten_bytes(batch["bytes"]), window)
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(runs.text),
                "start": runs.start.astype(np.int32),
                "windows": runs.windows.astype(np.int32),
                "anchor": runs.anchor,
                "recurs": runs.recurs,
            }
        )


def _fetch_runs(batches: Batches, window: int) -> Batches:
    for batch in split_batches(batches, "bytes"):
        data, offsets = arrays.flatten_bytes(batch["bytes"])
        runs, text_idx = batch["runs"].flatten(), arrays.parent_indices(
            arrays.get_offsets(batch["runs"])
        )
        starts = offsets[text_idx] + runs.field("start").to_numpy()
        lengths = runs.field("windows").to_numpy() + window - 1
        # Texts whose owner hashes collide receive each other's runs; the in-bounds ones only add sorting work.
        in_bounds = starts + lengths <= offsets[text_idx + 1]
        columns = {name: batch[name].take(text_idx[in_bounds]) for name in DOCUMENT_KEY}
        columns |= {
            name: runs.field(name).filter(in_bounds)
            for name in ("start", "key", "salted")
        }
        yield pa.record_batch(
            columns
            | {
                "bytes": _extract_byte_ranges(
                    data, starts[in_bounds], lengths[in_bounds]
                )
            }
        )


def _sort_partition(batches: Batches, window: int) -> Batches:
    """Radix-sort runs arriving in key and corpus order. Each batch carries over only its last key's first occurrences."""
    carryover: list[pa.RecordBatch] = []
    for batch in split_batches(batches, "bytes", _SORT_SLICE_BYTES):
        runs = pa.concat_batches([*carryover, batch])
        key, doc, variant, start = (
            runs[name].to_numpy() for name in ("key", *DOCUMENT_KEY, "start")
        )
        data, offsets = arrays.flatten_bytes(runs["bytes"])
        n_windows = np.diff(offsets) - window + 1
        # Duplicate rows of a document produce duplicate runs; skip them.
        n_windows[
            ~np.any(
                [
                    arrays.run_start_mask(column)
                    for column in (key, doc, variant, start, n_windows)
                ],
                axis=0,
            )
        ] = 0
        run_idx = arrays.parent_indices(arrays.lengths_to_offsets(n_windows))
        data_pos = arrays.concat_ranges(offsets[:-1], n_windows)
        doc_pos = data_pos + (start - offsets[:-1])[run_idx]
        first_match = find_first_prefix_match(
            data, data_pos, arrays.run_start_mask(key[run_idx]), window
        )
        doc_idx = np.cumsum(
            arrays.run_start_mask(doc) | arrays.run_start_mask(variant)
        )[run_idx]
        is_repeated = (doc_idx[first_match] != doc_idx) | (
            doc_pos[first_match] < doc_pos
        )

        span_starts = np.flatnonzero(
            arrays.run_start_mask(run_idx) | arrays.run_start_mask(is_repeated)
        )
        lengths = np.diff(span_starts, append=len(run_idx)) + window - 1
        should_emit = (run_idx[span_starts] >= len(runs) - len(batch)) & (
            is_repeated[span_starts] | np.asarray(runs["salted"])[run_idx[span_starts]]
        )
        span_starts = span_starts[should_emit]
        lengths = lengths[should_emit]
        yield pa.record_batch(
            {
                "doc": doc[run_idx[span_starts]],
                "variant": variant[run_idx[span_starts]],
                "start": doc_pos[span_starts].astype(np.int32),
                "stop": (doc_pos[span_starts] + lengths).astype(np.int32),
                "repeated": is_repeated[span_starts],
                "bytes": _extract_byte_ranges(
                    data,
                    data_pos[span_starts],
                    np.where(is_repeated[span_starts], 0, lengths),
                ),
            }
        )
        carryover = [
            runs.take(np.unique(run_idx[~is_repeated & (key == key[-1])[run_idx]]))
        ]


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    views = pa.LargeListViewArray.from_arrays(starts, lengths.astype(np.int64), data)
    return arrays.binary_array(
        views.flatten().to_numpy(), arrays.lengths_to_offsets(lengths)
    )


def _remove_spans_batch(texts: pa.Array, covers: pa.Array) -> pa.Array:
    offsets = arrays.get_offsets(covers)
    starts, stops = (
        covers.flatten().field(name).to_numpy() for name in ("start", "stop")
    )
    results = (
        (
            _remove_spans(text.as_py(), starts[begin:end], stops[begin:end])
            if begin < end
            else (None, None, [])
        )
        for text, begin, end in zip(texts, offsets[:-1], offsets[1:], strict=True)
    )
    return pa.array(results, _CUT_ARROW_TYPE, size=len(texts))


def _remove_spans(
    text: bytes, starts: np.ndarray, stops: np.ndarray
) -> tuple[str, bytes, list[tuple[int, int]]]:
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = starts[1:] > stops[:-1]
    starts, stops = (
        starts[np.append(True, gaps)].tolist(),
        stops[np.append(gaps, True)].tolist(),
    )
    kept_parts = [
        text[begin:end]
        for begin, end in zip([0, *stops], [*starts, len(text)], strict=True)
    ]
    return (
        "".join(part.decode(errors="ignore") for part in kept_parts),
        b"".join(kept_parts),
        list(zip(starts, stops, strict=True)),
    )
