"""Byte-level BPE encoding and decoding, implemented as recursive DuckDB queries inside each Spark task.

No shuffle is needed: each task splits its texts into words, encodes the words missing from its worker's cache, and
concatenates the token ids. The ids match those produced by ``tiktoken`` without special tokens.
"""

import base64
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from tokenizers import Regex, pre_tokenizers

from tallyloom.llm import arrays
from tallyloom.llm.rows import with_struct_fields
from tallyloom.llm.tasks import map_values, slices_by_size
from tallyloom.llm.words import WordTokenCache

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each word is a linked list with one row per token. Each iteration finds the word's leftmost lowest-rank pair, drops
# the left row, replaces the right row with the merged token, and updates the preceding row's next_token. A word with
# no mergeable pair left is marked as settled.
MERGE_WORDS_SQL = """
WITH RECURSIVE symbols(word, pos, token, next_pos, next_token, settled) AS (
    SELECT word, pos, token, pos + 1, next_token, false FROM word_bytes
    UNION ALL
    SELECT s.word,
           if(s.pos = best.next_pos, best.pos, s.pos),
           if(s.pos = best.next_pos, best.merged, s.token),
           s.next_pos,
           if(s.next_pos = best.pos, best.merged, s.next_token),
           best.word IS NULL
    FROM symbols s
    LEFT JOIN (
        SELECT word, (min(turn) >> 32)::INT AS merged, (min(turn) & 4294967295)::INT AS pos,
               arg_min(next_pos, turn) AS next_pos
        FROM (
            SELECT word, next_pos, (merged::BIGINT << 32) | pos AS turn
            FROM symbols JOIN merges USING (token, next_token)
        )
        GROUP BY word
    ) best ON s.word = best.word
    WHERE NOT s.settled AND s.pos IS DISTINCT FROM best.pos
)
SELECT pos, token FROM symbols WHERE settled ORDER BY pos
"""

DECODE_TEXTS_SQL = """
SELECT text, unhex(string_agg(hex, '' ORDER BY pos)) AS bytes, count(*) AS tokens
FROM text_tokens JOIN vocabulary USING (token)
GROUP BY text
"""

# (byte offset, token id) pairs, sorted by offset.
_PositionedTokens = list[tuple[int, int]]

_SLICE_BYTES = 2 << 20
_ROWS_PER_QUERY = 1 << 18
_CACHE_BYTES = 40 << 20
# Windows over a repeated token align only if its length divides the stride. Most token lengths divide this value.
_STRIDE_BYTES = 120
# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_SPACE_LEAD_BYTE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Matches anything beyond the Latin and combining mark blocks, which are fully assigned and so the same in all
# Unicode versions.
_NON_LATIN_PATTERN = r"[^\x{0}-\x{36F}]"


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``. Null or empty text yields an empty array.

    Rows are encoded independently, so document ids, duplicates and other columns have no effect. An existing column
    with the same name as an output column is overwritten. ``ranks_path`` lists base64 tokens with their ranks and only
    needs to be readable on the driver.
    """
    return docs.withColumn(
        "ids", _apply_codec(_Codec.encode, "text", "array<int>", ranks_path)
    )


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, empty for null or empty ids. An unknown id fails the job."""
    return df.withColumn(
        "decoded", _apply_codec(_Codec.decode, "ids", "binary", ranks_path)
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single pass through one Python worker."""
    return with_struct_fields(
        docs,
        _apply_codec(
            _Codec.round_trip,
            "text",
            "struct<ids array<int>, decoded binary>",
            ranks_path,
        ),
    )


class _Codec:
    """Per-worker BPE codec, backed by an in-process DuckDB database holding the vocabulary and merge tables."""

    def __init__(self, rank_lines: bytes):
        fields = (line.split() for line in rank_lines.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in fields}
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        self._tokens = pa.array(ranks, pa.binary())
        self._ranks = pa.array(ranks.values(), pa.int32())
        self._token_bytes = {rank: len(token) for token, rank in ranks.items()}
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._split_latin = regex.compile(SPLIT_PATTERN).findall
        self._split_any = pre_tokenizers.Split(
            Regex(SPLIT_PATTERN), "isolated"
        ).pre_tokenize_str
        self._chunks = WordTokenCache(self._encode_chunks, _CACHE_BYTES)
        self._words = WordTokenCache(self._encode_words, _CACHE_BYTES)

        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        merge_table = pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["token", "next_token", "merged"],
        )
        self._database.from_arrow(merge_table).create("merges")
        vocabulary = self._database.from_arrow(
            pa.table({"token": self._ranks, "bytes": self._tokens})
        )
        vocabulary.project("token, hex(bytes) AS hex").create("vocabulary")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids.

        Texts are first chunked before each space or newline followed by non-whitespace. This is safe because
        ``SPLIT_PATTERN`` always splits there.
        """
        data, offsets = arrays.flatten_bytes(texts)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[~_IS_SPACE_LEAD_BYTE[data[spaces + 1]]]] = is_boundary[
            offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        return self._chunks.encode_texts(
            arrays.binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        return pa.concat_arrays(
            [
                self._decode_some(ids[part])
                for part in slices_by_size(ids, _ROWS_PER_QUERY)
            ]
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ids together with their decoded bytes."""
        ids = self.encode(texts)
        return arrays.struct_array(ids=ids, decoded=self.decode(ids))

    def _decode_some(self, ids: pa.ListArray) -> pa.Array:
        tokens = ids.flatten()
        text_indices = arrays.parent_indices(
            arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ).astype(np.int32)
        rows = pa.table(
            {
                "text": text_indices,
                "pos": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
        )
        decoded = self._run(DECODE_TEXTS_SQL, "text_tokens", rows)
        if pc.sum(decoded["tokens"], min_count=0).as_py() != len(tokens):
            raise ValueError("Some ids are not in the vocabulary.")
        row_indices = pc.index_in(
            np.arange(len(ids), dtype=np.int32),
            value_set=decoded["text"].combine_chunks(),
        )
        return decoded["bytes"].combine_chunks().take(row_indices).fill_null(b"")

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenise chunks into words and encode them.

        ``regex`` is faster, but only ``tokenizers`` classifies non-Latin letters and digits exactly like ``tiktoken``.
        """
        texts = chunks.cast(pa.string())
        non_latin_mask = np.asarray(
            pc.match_substring_regex(texts, _NON_LATIN_PATTERN)
        ).tolist()
        matches = [
            (
                [word for word, _ in self._split_any(text)]
                if has_non_latin
                else self._split_latin(text)
            )
            for text, has_non_latin in zip(
                texts.to_numpy(zero_copy_only=False), non_latin_mask, strict=True
            )
        ]
        words = pa.array(list(chain.from_iterable(matches)), pa.string())
        return self._words.encode_texts(
            words, arrays.lengths_to_offsets(np.fromiter(map(len, matches), np.int64))
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words with BPE. A word in the vocabulary maps directly to its id, even if no merges produce it."""
        vocab_ids = self._ranks.take(pc.index_in(words, value_set=self._tokens))
        is_token = np.asarray(vocab_ids.is_valid())
        is_long = (pc.binary_length(words).to_numpy() > 2 * _STRIDE_BYTES) & ~is_token
        masks = [is_token, is_long, ~is_token & ~is_long]
        encoded = [
            arrays.list_array(vocab_ids.drop_null(), np.arange(is_token.sum() + 1)),
            pa.array(
                self._merge_long(words.filter(is_long).to_pylist()),
                pa.list_(pa.int32()),
            ),
            self._merge(words.filter(masks[-1])),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate(list(map(np.flatnonzero, masks))))
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        merged = [
            self._merge_some(words[part])
            for part in slices_by_size(words, _ROWS_PER_QUERY)
        ]
        return pa.chunked_array(merged, pa.list_(pa.int32())).combine_chunks()

    def _merge_some(self, words: pa.Array) -> pa.ListArray:
        data, offsets = arrays.flatten_bytes(words)
        token = self._byte_ranks[data]
        next_token = np.roll(token, -1)
        next_token[offsets[1:] - 1] = -1
        positions = {
            "word": arrays.parent_indices(offsets).astype(np.int32),
            "pos": np.arange(len(data), dtype=np.int32),
        }
        rows = self._run(
            MERGE_WORDS_SQL,
            "word_bytes",
            pa.table(positions | {"token": token, "next_token": next_token}),
        )
        return arrays.list_array(
            rows["token"].combine_chunks(),
            np.searchsorted(rows["pos"].to_numpy(), offsets),
        )

    def _merge_long(self, words: list[bytes]) -> list[list[int]]:
        """Encode long words as a batch of overlapping windows, since one merge per iteration takes quadratic time."""
        return list(map(self._joined, words, self._stretches(words, 0, _STRIDE_BYTES)))

    def _stretches(
        self, words: list[bytes], start: int, stride: int
    ) -> Iterator[list[_PositionedTokens]]:
        """Yield each word's encoded sliding windows from byte offset ``start``, with 50% overlap."""
        window_starts = [
            range(start, max(start + 1, len(word) - stride), stride) for word in words
        ]
        windows = [
            word[pos : pos + 2 * stride]
            for word, starts in zip(words, window_starts, strict=True)
            for pos in starts
        ]
        dict_encoded = pa.array(windows, pa.binary()).dictionary_encode()
        merged = (
            ids.as_py()
            for ids in self._merge(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        for starts in window_starts:
            yield [
                list(
                    zip(
                        accumulate(map(self._token_bytes.get, tokens), initial=pos),
                        tokens,
                        strict=False,
                    )
                )
                for pos, tokens in zip(starts, merged, strict=False)
            ]

    def _joined(self, word: bytes, windows: list[_PositionedTokens]) -> list[int]:
        """Splice a word's encoded windows. If they are misaligned, as in a run of one token, re-split the remainder."""
        spliced: _PositionedTokens = []
        max_mismatch_pos, stride = 0, _STRIDE_BYTES
        while mismatch_pos := _splice_chunks(spliced, windows):
            start, token = spliced[
                bisect_left(spliced, (mismatch_pos - stride // 2,), hi=len(spliced) - 1)
            ]
            stride = (
                math.lcm(_STRIDE_BYTES, self._token_bytes[token])
                if mismatch_pos > max_mismatch_pos
                else 2 * stride
            )
            max_mismatch_pos = max(max_mismatch_pos, mismatch_pos)
            [windows] = self._stretches([word], start, stride)
        return [token for _, token in spliced]

    def _run(self, sql: str, view_name: str, table: pa.Table) -> pa.Table:
        self._database.register(view_name, table)
        try:
            return self._database.sql(sql).to_arrow_table()
        finally:
            self._database.unregister(view_name)


def _splice_chunks(spliced: _PositionedTokens, windows: list[_PositionedTokens]) -> int:
    """Extend ``spliced`` in place. Return the offset of the first window that fails to align, or 0 if all align.

    A token sequence is a word's BPE encoding if and only if every adjacent pair is the encoding of its own bytes. Two
    encodings can therefore be spliced wherever they have the same token at the same offset.
    """
    for window in windows:
        start = window[0][0]
        overlap_index = bisect_left(spliced, (start,))
        shared = (
            set(spliced[overlap_index:]).intersection(window) if start else {window[0]}
        )
        if not shared:
            return start
        splice_point = max(shared)
        spliced[bisect_left(spliced, splice_point[:1]) :] = window[
            window.index(splice_point) :
        ]
    return 0


@lru_cache(maxsize=1)
def _get_codec(rank_lines: bytes) -> _Codec:
    return _Codec(rank_lines)


def _apply_codec(
    method: Callable[[_Codec, pa.Array], pa.Array],
    column: str,
    result_type: str,
    ranks_path: str,
) -> Column:
    rank_lines = Path(ranks_path).read_bytes()
    return map_values(
        column,
        lambda values: method(_get_codec(rank_lines), values),
        result_type,
        _SLICE_BYTES,
    )
