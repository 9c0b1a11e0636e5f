"""Benchmark decontamination using spaced seeds.

Exact n-gram matching misses a benchmark passage as soon as one word in n is changed. A spaced seed
(Ma, Tromp and Li, 2002) hashes only the positions that its mask selects, so a suitable family of
masks tolerates a few substitutions. Document seeds are joined with benchmark seeds, and each hit is
then verified by comparing the surrounding words.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    size,
    sort_array,
    struct,
)

from lodgewind.llm.arrays import (
    binary_rows,
    concat_to_numpy,
    segment_ids,
    segment_positions,
    pad_segments,
    window_hashes,
)
from lodgewind.llm.corpus import (
    DOCUMENT_KEYS,
    join_annotations,
    text_key,
    sanitized_text,
)
from lodgewind.llm.words import Words, iter_text_chunks
from lodgewind.runtime import (
    register_module_by_value,
    store,
    materialise_with_count,
    materialise_with_metrics,
)

register_module_by_value(__name__)

# Cap the Bloom filter of benchmark seeds at this many 64-bit cells (32 MiB). A larger benchmark
# only raises the false positive rate, so more seeds reach the join.
MAX_FILTER_CELLS = 1 << 22
# Each seed sets three bits in its cell, indexed by the seed's 6-bit fields at these offsets.
_FILTER_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class SeedConfig:
    """Overlap criteria and the seed masks guaranteed to detect every such overlap.

    An overlap is `window` consecutive words of a benchmark item that appear in a document in the
    same order, with at most `max_substitutions` substitutions. Shorter items are compared in full,
    allow proportionally fewer substitutions, and use the lower-weight `short_masks`. Items with
    fewer than `min_item_words` words are skipped, since ordinary text would match them.
    """

    window: int = 13
    max_substitutions: int = 2
    min_item_words: int = 7
    masks: tuple[str, ...] = ("#######", "###-#--###", "##--###-#-#")
    short_masks: tuple[str, ...] = ("#####", "##-###", "###-##")

    def __post_init__(self):
        for length in (self.window, *range(self.min_item_words, self.window)):
            placements = [
                {start + offset for offset in _mask_offsets(mask)}
                for mask in (self.masks if length == self.window else self.short_masks)
                for start in range(length - len(mask) + 1)
            ]
            for substituted in combinations(range(length), self.substitutions(length)):
                if not any(
                    placement.isdisjoint(substituted) for placement in placements
                ):
                    raise ValueError(
                        f"the masks miss an overlap of {length} words with changes at {substituted}"
                    )

    def substitutions(self, length: int | np.ndarray) -> int | np.ndarray:
        """Return the number of substitutions allowed in an overlap of the given length."""
        return length * self.max_substitutions // self.window

    def all_masks(self) -> tuple[str, ...]:
        """Return the masks for both full-length and short items."""
        return (*self.masks, *self.short_masks)

    def reach(self) -> np.ndarray:
        """Return the offsets from a seed's start covered by any window that can contain it."""
        return np.arange(min(map(len, self.all_masks())) - self.window, self.window)


def _mask_offsets(mask: str) -> list[int]:
    """Return the offsets selected by a mask."""
    return [offset for offset, char in enumerate(mask) if char == "#"]


def _with_word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append a `length` column with each text's word count after normalisation."""
    for chunk in iter_text_chunks(batches):
        counts = Words.split(chunk["text"]).folded().counts
        yield chunk.append_column("length", pa.array(counts, pa.int64()))


def _extract_seeds(
    batches: Iterable[pa.RecordBatch],
    seeds: SeedConfig,
    masks: tuple[str, ...],
    wanted: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per seed in each text, with the surrounding word hashes as `context`."""
    for chunk in iter_text_chunks(batches):
        words = Words.split(chunk["text"]).folded()
        hashes, padded_indices = pad_segments(
            words.hashes(), words.counts, seeds.window
        )
        text_ids = segment_ids(words.counts)
        positions = segment_positions(words.counts)
        remaining_words = words.counts[text_ids] - positions
        for mask in masks:
            mask_id = seeds.all_masks().index(mask)
            offsets = _mask_offsets(mask)
            seed_hashes = window_hashes(hashes, offsets)[padded_indices] + np.uint64(
                mask_id
            )
            in_bounds = remaining_words > offsets[-1]
            selected = np.flatnonzero(
                in_bounds & wanted(seed_hashes) if wanted else in_bounds
            )
            context_hashes = hashes[padded_indices[selected, None] + seeds.reach()]
            # 32 bits per hash are enough here; zero is reserved for padding outside the text.
            context = context_hashes.astype(np.uint32) | (context_hashes != 0)
            yield (
                chunk.drop_columns("text")
                .take(text_ids[selected])
                .append_column("seed", pa.array(seed_hashes[selected].view(np.int64)))
                .append_column("position", pa.array(positions[selected]))
                .append_column("words", pa.array(words.counts[text_ids[selected]]))
                .append_column("context", binary_rows(context))
            )


def _build_bloom_filter(item_seeds: DataFrame, seed_count: int) -> np.ndarray:
    n_cells = min(4 << seed_count.bit_length(), MAX_FILTER_CELLS)
    bits_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    nonzero_cells = (
        item_seeds.groupBy(col("seed").bitwiseAND(n_cells - 1).alias("cell"))
        .agg(bit_or(expr(bits_sql)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells


def _might_contain(bloom_filter: np.ndarray, seed_hashes: np.ndarray) -> np.ndarray:
    seed_hashes = seed_hashes.view(np.int64)
    cells = bloom_filter[seed_hashes & (len(bloom_filter) - 1)]
    all_bits_set = 1
    for shift in _FILTER_SHIFTS:
        all_bits_set &= cells >> (seed_hashes >> shift & 63)
    return all_bits_set == 1


def _verify_hits(
    hits: Iterable[pa.RecordBatch], seeds: SeedConfig
) -> Iterator[pa.RecordBatch]:
    """Keep hits that fall within an overlap and add its first and last matching word positions."""
    offsets = seeds.reach()

    def count_per_window(flags: np.ndarray) -> np.ndarray:
        return sliding_window_view(flags, seeds.window, axis=1).sum(axis=2)

    for batch in hits:
        doc_context, item_context = (
            concat_to_numpy(batch[name], np.uint32).reshape(-1, len(offsets))
            for name in ("context", "item_context")
        )
        matches = (doc_context == item_context) & (item_context != 0)
        length = np.minimum(batch["item_words"].to_numpy(), seeds.window)[:, None]
        min_matches = length - seeds.substitutions(length)
        is_overlap = (count_per_window(item_context != 0) == length) & (
            count_per_window(matches) >= min_matches
        )
        matches &= (
            count_per_window(np.pad(is_overlap, [(0, 0), (seeds.window - 1,) * 2])) > 0
        )

        positions = batch["position"].to_numpy()
        first = offsets[matches.argmax(axis=1)]
        last = offsets[::-1][matches[:, ::-1].argmax(axis=1)]
        yield (
            batch.select([*DOCUMENT_KEYS, "item_id", "alignment"])
            .append_column("first_word", pa.array(positions + first))
            .append_column("last_word", pa.array(positions + last))
            .filter(is_overlap.any(axis=1))
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return one row per span where a document overlaps a `benchmark` item (`item_id`, `text`).

    Words are lowercased and stripped of punctuation before comparison. `first_word` and `last_word`
    are zero-based indices into the document's normalised words. Logs a warning with the number of
    items too short to check.
    """
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitized_text().alias("text")
    ).distinct()
    length = col("length")
    is_short = length.between(seeds.min_item_words, seeds.window - 1)
    items, metrics = materialise_with_metrics(
        items.mapInArrow(
            _with_word_counts, "item_id bigint, text string, length bigint"
        ),
        "benchmark-items",
        short=count_if(is_short),
        unchecked=count_if(length < seeds.min_item_words),
    )
    if metrics["unchecked"]:
        logging.getLogger(__name__).warning(
            "%d benchmark items have under %d words and are not checked",
            metrics["unchecked"],
            seeds.min_item_words,
        )
    seed_fields = "seed bigint, position bigint, words bigint, context binary"

    def extract_item_seeds(condition: Column, masks: tuple[str, ...]) -> DataFrame:
        return (
            items.filter(condition)
            .drop("length")
            .mapInArrow(
                partial(_extract_seeds, seeds=seeds, masks=masks),
                f"item_id bigint, {seed_fields}",
            )
            .toDF("item_id", "seed", "item_position", "item_words", "item_context")
        )

    masks = seeds.masks
    item_seeds = extract_item_seeds(
        length >= max(seeds.window, seeds.min_item_words), masks
    )
    if metrics["short"]:
        masks, item_seeds = seeds.all_masks(), item_seeds.union(
            extract_item_seeds(is_short, seeds.short_masks)
        )
    item_seeds, seed_count = materialise_with_count(item_seeds, "benchmark-seeds")
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, seed_count)
    )
    extract_candidate_seeds = partial(
        _extract_seeds,
        seeds=seeds,
        masks=masks,
        wanted=lambda hashes: _might_contain(bloom_filter.value, hashes),
    )
    key_fields = "doc_id bigint, text_key bigint"
    texts = docs.select(
        col("doc_id").cast("bigint"), text_key(), sanitized_text().alias("text")
    )
    # Materialise the seeds first; otherwise a broadcast join runs two Python workers per task.
    return (
        store(
            texts.mapInArrow(extract_candidate_seeds, f"{key_fields}, {seed_fields}"),
            "likely-seeds",
        )
        .join(item_seeds, "seed")
        .withColumn("alignment", col("position") - col("item_position"))
        .mapInArrow(
            partial(_verify_hits, seeds=seeds),
            f"{key_fields}, item_id bigint, alignment bigint, first_word bigint, last_word bigint",
        )
        .groupBy(*DOCUMENT_KEYS, "item_id", "alignment")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
        .drop("alignment")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedConfig = SeedConfig()
) -> DataFrame:
    """Add `overlaps` (see `find_overlaps`) and a `contaminated` flag to every row of `docs`.

    Existing columns with those names are replaced. Null and empty texts on either side never match,
    so an empty benchmark flags no documents. Benchmark items are deduplicated, items with a null id
    still count as contamination, and rows with null or duplicate document ids are evaluated
    independently. Texts are never truncated, and empty input returns an empty result.
    """
    spans = sort_array(collect_set(struct("first_word", "last_word", "item_id")))
    doc_overlaps = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy(*DOCUMENT_KEYS)
        .agg(spans.alias("overlaps"))
    )
    return (
        join_annotations(docs, store(doc_overlaps, "overlaps"))
        .withColumn("overlaps", coalesce("overlaps", array()))
        .withColumn("contaminated", size("overlaps") > 0)
    )
