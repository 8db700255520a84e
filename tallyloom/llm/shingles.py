"""Word shingle sets: hashing, MinHash sketches, and exact Jaccard similarity for a bounded number of sets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyloom.llm import arrays
from tallyloom.llm.tasks import slices_by_size
from tallyloom.llm.words import split_words

SKETCH_SIZE = 128
SKETCH_TYPE = "struct<n_shingles long, digest binary, tokens array<int>>"

_PERMUTATIONS = arrays.mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
# Shingles in at most this many documents are counted pairwise; more frequent ones use a matrix product.
_RARE_DOC_FREQUENCY = 16
_MATRIX_COLUMNS = 2048


class ShingleSets(NamedTuple):
    """The sorted, distinct 64-bit shingle hashes of each text, and the offsets at which each text's hashes start."""

    hashes: np.ndarray
    offsets: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's ``width``-word shingles, ASCII-lowercased. Shorter texts give one, or none if they are blank."""
    sets = [
        hashes
        for chunk in slices_by_size(texts)
        for hashes in _hash_shingles(texts[chunk], width)
    ]
    return ShingleSets(
        np.concatenate(sets),
        arrays.lengths_to_offsets(np.fromiter(map(len, sets), np.int64)),
    )


def hash_lists(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's shingle hashes as a list of signed integers."""
    hashes, offsets = shingle_sets(texts, width)
    return arrays.list_array(hashes.view(np.int64), offsets)


def sketch(texts: pa.Array, width: int) -> pa.StructArray:
    """Compute each text's distinct shingle count, shingle set digest and MinHash signature."""
    hashes, offsets = shingle_sets(texts, width)
    sizes = np.diff(offsets)
    signatures = np.zeros((SKETCH_SIZE, len(texts)), np.uint32)
    if len(hashes):
        hashes32 = hashes.astype(np.uint32) | np.uint32(1)
        permuted = np.empty(len(hashes), np.uint32)
        for row, multiplier in zip(signatures, _PERMUTATIONS, strict=True):
            row[sizes > 0] = np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted), offsets[:-1][sizes > 0]
            )
    return arrays.struct_array(
        n_shingles=sizes,
        digest=pa.array(
            [
                xxhash.xxh3_128_digest(text_hashes)
                for text_hashes in np.split(hashes, offsets[1:-1])
            ],
            pa.binary(),
        ),
        tokens=arrays.list_array(
            signatures.T.ravel().view(np.int32), np.arange(len(texts) + 1) * SKETCH_SIZE
        ),
    )


def similar_pairs(
    sets: ShingleSets, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of sets with Jaccard similarity of at least ``threshold_pct`` percent, lower index first."""
    sizes = np.diff(sets.offsets)
    overlap = _intersection_sizes(sets)
    return np.nonzero(
        (overlap > 0)
        & (100 * overlap >= threshold_pct * (sizes[:, None] + sizes - overlap))
    )


def _hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts.cast(pa.string())))
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that one with fewer than ``width`` words still forms a complete shingle.
    starts = offsets[:-1] + np.arange(len(texts)) * width
    counts = np.diff(offsets)
    padded = np.zeros(len(words) + (len(texts) + 1) * width, np.uint64)
    padded[arrays.concat_ranges(starts, counts)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = padded[:-width]
    for step in range(1, width):
        hashes = arrays.mix64(hashes) + padded[step : step - width]
    hashes = arrays.mix64(hashes)

    stops = starts + np.maximum(counts - width + 1, np.minimum(counts, 1))
    sorted_hashes = (
        np.sort(hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    )
    return [
        text_hashes[arrays.run_start_mask(text_hashes)] for text_hashes in sorted_hashes
    ]


def _intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Return the pairwise intersection sizes as a strictly upper triangular matrix."""
    n_sets = len(sets.offsets) - 1
    order = np.argsort(sets.hashes, kind="stable")
    set_ids = arrays.parent_indices(sets.offsets)[order]
    shingle_ids = np.cumsum(arrays.run_start_mask(sets.hashes[order]))
    is_frequent = np.bincount(shingle_ids)[shingle_ids] > _RARE_DOC_FREQUENCY
    overlap = np.zeros((n_sets, n_sets), np.int64)

    rare_idx = np.flatnonzero(~is_frequent)
    for gap in range(1, min(n_sets, _RARE_DOC_FREQUENCY)):
        rare_idx = rare_idx[rare_idx + gap < len(shingle_ids)]
        rare_idx = rare_idx[shingle_ids[rare_idx] == shingle_ids[rare_idx + gap]]
        np.add.at(
            overlap.reshape(-1), set_ids[rare_idx] * n_sets + set_ids[rare_idx + gap], 1
        )

    row_idx = set_ids[is_frequent]
    col_idx = np.cumsum(arrays.run_start_mask(shingle_ids[is_frequent])) - 1
    for block_start in range(0, col_idx.max(initial=-1) + 1, _MATRIX_COLUMNS):
        block = slice(
            *np.searchsorted(col_idx, [block_start, block_start + _MATRIX_COLUMNS])
        )
        incidence = np.zeros((n_sets, col_idx[block][-1] - block_start + 1), np.float32)
        incidence[row_idx[block], col_idx[block] - block_start] = 1
        overlap += np.triu(incidence @ incidence.T, 1).astype(np.int64)
    return overlap
