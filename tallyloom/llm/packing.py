"""Tokenise documents and pack them into fixed-capacity training sequences, splitting only oversized documents."""

import os
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache, partial
from itertools import accumulate, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tallyloom.llm import arrays
from tallyloom.llm.packing_plan import Pattern, plan_sequences
from tallyloom.llm.rows import nest_columns, unnest_columns
from tallyloom.llm.segments import with_global_rank, with_plan
from tallyloom.llm.tasks import map_values
from tallyloom.llm.words import WordTokenCache, split_words
from tallyloom.plans.lineage import ScratchSpace

ID_BYTES = 4

_SLICE_BYTES = 3 << 20
_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = "~"


class _Placement(NamedTuple):
    first_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``end_id``, and split the ids into pieces of up to ``capacity`` tokens.

    Returns one row per piece, with all input columns except ``text``, plus ``piece`` (zero-based index), ``start``
    (token offset), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text produces one
    piece containing only ``end_id``. Rows are processed independently, including duplicates. Output columns overwrite
    input columns of the same name.

    Args:
        tokenizer_path: path to a ``tokenizers`` library file; it only needs to exist on the driver.
        by_word: encode each distinct word once, which is several times faster. Only correct for tokenizers
            that split on whitespace and discard it.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenise = partial(
        _tokenize_and_split,
        definition=definition,
        by_word=by_word,
        capacity=capacity,
        end_id=end_id,
    )
    tokenised = nest_columns(
        docs, pieces=map_values("text", tokenise, "array<binary>", _SLICE_BYTES)
    )
    output_columns = {
        "piece": col("piece"),
        "start": col("piece").cast("long") * capacity,
        "length": expr(f"length(ids) DIV {ID_BYTES}"),
        "ids": col("ids"),
    }
    return unnest_columns(
        tokenised.select("row", posexplode_outer("pieces").alias("piece", "ids")),
        output_columns,
    ).drop("text")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack whole pieces into sequences, adding ``sequence_id`` and ``offset``, both zero-based with no gaps.

    Packing patterns are computed from the global ``length`` histogram (see ``packing_plan``). Pieces of each length
    are assigned to slots in row-hash order, which is deterministic and avoids skew even if all lengths are equal.
    Duplicate rows each get their own slot, and an empty input produces an empty result.
    Raises ``ValueError`` if any length is null or not between 1 and ``capacity``.
    """
    rows = nest_columns(pieces, length=col("length")).withColumn(
        "tie", xxhash64(to_json("row"))
    )
    with ScratchSpace(free_shuffles=True) as scratch:
        rows = scratch.keep(rows)
        valid_length = when(col("length").between(1, capacity), col("length"))
        counts = dict(rows.groupBy(valid_length).count().collect())
        if None in counts:
            raise ValueError(
                f"{counts[None]} piece(s) have no length between 1 and {capacity}."
            )
        rows = with_global_rank(rows, ["length", "tie"])
    rows_with_plan = with_plan(
        rows,
        list(_plan_placements(plan_sequences(counts, capacity), counts)),
        _Placement._fields,
    )
    output_columns = {
        "sequence_id": expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        "offset": expr("first_offset + (rank - first_rank) % per_sequence * length"),
    }
    return unnest_columns(rows_with_plan, output_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into ``sequence_id, length, offsets, ids`` rows, where ``offsets`` marks document starts."""
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            sort_array(collect_list(struct("offset", "ids"))).alias("parts"),
        )
        .selectExpr(
            "sequence_id",
            "length",
            "parts.offset AS offsets",
            "reduce(parts.ids, X'', (a, b) -> a || b) AS ids",
        )
    )


def _plan_placements(
    patterns: list[Pattern], counts: Mapping[int, int]
) -> Iterator[_Placement]:
    lengths = sorted(counts)
    next_rank = dict(
        zip(
            lengths,
            accumulate((counts[length] for length in lengths), initial=0),
            strict=False,
        )
    )
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.lengths.items():
            yield _Placement(next_rank[length], sequence_id, per_sequence, offset)
            next_rank[length] += per_sequence * pattern.copies
            offset += per_sequence * length
        sequence_id += pattern.copies


def _tokenize_and_split(
    texts: pa.Array, definition: str, by_word: bool, capacity: int, end_id: int
) -> pa.Array:
    encoded = _get_encoder(definition, by_word)(texts.cast(pa.string()).fill_null(""))
    offsets = arrays.get_offsets(encoded)
    ids = np.insert(encoded.flatten().to_numpy().astype("<u4"), offsets[1:], end_id)
    offsets += np.arange(len(offsets))
    piece_offsets = arrays.lengths_to_offsets(-(-np.diff(offsets) // capacity))
    text_idx = arrays.parent_indices(piece_offsets)
    starts = (
        offsets[text_idx]
        + (np.arange(len(text_idx)) - piece_offsets[text_idx]) * capacity
    )
    return arrays.list_array(
        arrays.binary_array(ids, np.append(starts, len(ids))), piece_offsets
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, by_word: bool) -> Callable[[pa.Array], pa.ListArray]:
    """Return the worker's cached text encoder. It is single-threaded because Spark already uses every core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not by_word:
        return lambda texts: _encode_texts(tokenizer, texts.to_pylist())
    cache = WordTokenCache(partial(_encode_words, tokenizer), _CACHE_BYTES)
    return lambda texts: cache.encode_texts(*split_words(texts))


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encoded = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    lengths = np.fromiter(map(len, encoded), np.int64)
    return arrays.list_array(
        np.fromiter(chain.from_iterable(encoded), np.int32),
        arrays.lengths_to_offsets(lengths),
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words in separator-delimited batches, falling back to one call per word if the separator is ambiguous."""
    separator_ids = tokenizer.encode(_WORD_SEPARATOR, add_special_tokens=False).ids
    encoded = []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = (
            words[start : start + _WORDS_PER_CALL]
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids = (
            _encode_texts(tokenizer, [f" {_WORD_SEPARATOR} ".join([*batch, ""])])
            .flatten()
            .to_numpy()
        )
        is_separator = np.isin(ids, separator_ids)
        if len(separator_ids) == 1 and is_separator.sum() == len(batch):
            ends = np.flatnonzero(is_separator) - np.arange(len(batch))
            encoded.append(arrays.list_array(ids[~is_separator], np.append(0, ends)))
        else:
            encoded.append(_encode_texts(tokenizer, batch))
    return pa.concat_arrays(encoded)
