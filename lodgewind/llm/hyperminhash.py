"""Shingle sets and their HyperMinHash sketches (Yu and Weber, 2017).

Each shingle is hashed into one of 256 buckets, and each bucket stores its minimum hash as a 16-bit
floating-point register: the leading zero count and the ten bits after the first set bit. To support
LSH banding of short texts, sketches are densified: an empty bucket copies another bucket's register
and flags it as a copy (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing",
2017).
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    sequence,
    substring,
    transform,
    xxhash64,
)

from lodgewind.llm.arrays import (
    binary_rows,
    is_first_in_text,
    concat_to_numpy,
    list_array,
    mix64,
    segment_ids,
    segment_positions,
    pad_segments,
    segment_sums,
    window_hashes,
)
from lodgewind.llm.words import Words, apply_text_udf
from lodgewind.runtime import register_module_by_value

register_module_by_value(__name__)

BUCKETS = 256
REGISTER_BYTES = 2
MANTISSA_BITS = 10
MAX_ZEROS = 31
DENSIFIED_FLAG = 1 << 15
# Number of high-order hash bits a register can encode; the low-order bits select the bucket.
_VALUE_BITS = MAX_ZEROS + 1 + MANTISSA_BITS
# Each bucket has its own probe sequence, which is the same for all sets.
_DENSIFICATION_ORDER = (
    mix64(np.arange(BUCKETS**2, dtype="u8"))
    .reshape(BUCKETS, -1)
    .argsort()
    .astype(np.uint8)
)


def _hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles and their count per text."""
    words = Words.split(pc.ascii_lower(texts))
    hashes, padded_indices = pad_segments(words.hashes(), words.counts, size - 1)
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    starts = padded_indices[
        segment_positions(words.counts) < np.repeat(counts, words.counts)
    ]
    shingles = window_hashes(hashes, range(size))[starts]
    is_first = is_first_in_text(shingles, counts)
    return shingles[is_first], segment_sums(is_first, counts)


def compute_registers(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute one row of densified registers for each set of hashes."""
    min_hashes = np.full(len(counts) * BUCKETS, 1 << _VALUE_BITS)
    register_indices = segment_ids(counts) * BUCKETS + (hashes % BUCKETS).view(np.int64)
    np.minimum.at(
        min_hashes,
        register_indices,
        (hashes >> np.uint64(64 - _VALUE_BITS)).view(np.int64),
    )
    is_filled = min_hashes < 1 << _VALUE_BITS

    fraction, bit_length = np.frexp(np.maximum(min_hashes, 1 << MANTISSA_BITS))
    mantissa = np.ldexp(2 * fraction - 1, MANTISSA_BITS).astype(np.int32)
    registers = np.where(
        is_filled,
        (_VALUE_BITS - bit_length) << MANTISSA_BITS | mantissa,
        DENSIFIED_FLAG,
    )

    empty_indices = np.flatnonzero(~is_filled & np.repeat(counts > 0, BUCKETS))
    for probe_batch in np.hsplit(_DENSIFICATION_ORDER, BUCKETS // 4):
        bucket = empty_indices % BUCKETS
        probes = probe_batch[bucket] + (empty_indices - bucket)[:, None]
        source_indices = probes[
            np.arange(len(empty_indices)), is_filled[probes].argmax(axis=1)
        ]
        has_source = is_filled[source_indices]
        registers[empty_indices[has_source]] |= registers[source_indices[has_source]]
        empty_indices = empty_indices[~has_source]
    return registers.astype("<u2").reshape(-1, BUCKETS)


def expected_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes."""
    a = size_a[:, None] / BUCKETS
    b = size_b[:, None] / BUCKETS
    # Registers with z leading zeros split the hash range 2^-(z+1) to 2^-z into equal intervals.
    lower = 0.5 ** np.arange(1, MAX_ZEROS + 2)
    joint_density = (
        a * b / (a + b) * (np.exp(-(a + b) * lower) - np.exp(-(a + b) * 2 * lower))
    )
    return BUCKETS * (joint_density * lower / 2**MANTISSA_BITS).sum(axis=1)


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the collision-corrected Jaccard similarity for pairs of non-empty sets.

    Also returns the number of buckets that each estimate is based on.
    """
    n_used = ((a < DENSIFIED_FLAG) | (b < DENSIFIED_FLAG)).sum(axis=1)
    n_equal = ((a == b) & (a < DENSIFIED_FLAG)).sum(axis=1)
    collisions = expected_collisions(size_a, size_b)
    return np.clip((n_equal - collisions) / (n_used - collisions), 0, 1), n_used


def _compute_sketches(
    texts: pa.Array, size: int, with_shingles: bool
) -> pa.StructArray:
    hashes, counts = _hash_shingles(texts, size)
    hash_sums = np.column_stack(
        [segment_sums(hashes, counts), segment_sums(mix64(hashes), counts)]
    )
    columns = {
        "size": counts,
        "set_key": binary_rows(hash_sums),
        "registers": binary_rows(compute_registers(hashes, counts)),
    }
    if with_shingles:
        columns["shingles"] = list_array(hashes.view(np.int64), counts)
    return pa.record_batch(columns).to_struct_array()


def sketch(text: Column, shingle_size: int, with_shingles: bool = False) -> Column:
    """Sketch a text's shingle set as a struct of `size`, `registers` and a 128-bit `set_key`.

    If `with_shingles` is true, also include the shingles as 64-bit hashes.
    """
    fields = "size: bigint, set_key: binary, registers: binary"
    if with_shingles:
        fields += ", shingles: array<bigint>"
    sketch_batch = partial(
        _compute_sketches, size=shingle_size, with_shingles=with_shingles
    )
    return apply_text_udf(sketch_batch, text, f"struct<{fields}>")


def band_hashes(registers: Column, band_size: int) -> Column:
    """Return one hash per LSH band of `band_size` consecutive registers."""
    band_bytes = band_size * REGISTER_BYTES
    return transform(
        sequence(lit(0), lit(BUCKETS // band_size - 1)),
        lambda band: xxhash64(
            band, substring(registers, band * band_bytes + 1, band_bytes)
        ),
    )


def may_reach_threshold(threshold: float, z_score: float, *sketch_cols: str) -> Column:
    """Check that a pair's Jaccard estimate is at most `z_score` standard errors below `threshold`.

    `sketch_cols` names four columns: the two sets' registers, followed by their sizes.
    """

    def is_candidate_pair(
        a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array
    ) -> pa.Array:
        registers = (
            concat_to_numpy(side, "<u2").reshape(-1, BUCKETS) for side in (a, b)
        )
        estimate, n_used = estimate_jaccard(
            *registers, size_a.to_numpy(), size_b.to_numpy()
        )
        standard_error = np.sqrt(threshold * (1 - threshold) / n_used)
        return pa.array(estimate >= threshold - z_score * standard_error)

    return arrow_udf(is_candidate_pair, "boolean")(*sketch_cols)
