"""Split batches of texts into words within a task, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from lodgewind.llm.arrays import balanced_slices, concat_to_numpy, segment_sums
from lodgewind.runtime import register_module_by_value

register_module_by_value(__name__)

# Small enough for the working arrays to stay in the CPU cache.
CHUNK_BYTES = 1 << 20
# Assumed per-row overhead, which bounds the number of rows in a chunk when texts are short.
_ROW_OVERHEAD_BYTES = 256


def _chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return balanced_slices(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in chunks with about `max_bytes` of `text`, never splitting a text."""
    for batch in batches:
        for rows in _chunk_slices(batch["text"], max_bytes):
            yield batch[rows]
    # The worker is reused across tasks and would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text: Column, sql_type: str
) -> Column:
    """Apply an Arrow function to a column of non-null texts, one chunk at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in _chunk_slices(texts, CHUNK_BYTES)]
        )

    return arrow_udf(apply_in_chunks, sql_type)(text)


class Words:
    """Dictionary-encoded words of a batch of texts. Word properties are computed once per entry.

    `index` holds each word's index into `spellings`, and `counts` the number of words per text.
    """

    def __init__(self, spellings: pa.Array, index: np.ndarray, counts: np.ndarray):
        non_empty = (pc.binary_length(spellings).to_numpy() > 0)[index]
        self.spellings = spellings
        self.index = index[non_empty]
        self.counts = segment_sums(non_empty, counts)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace."""
        # Encode per chunk so that most duplicates are found using small, fast hash tables.
        encoded, counts = [], []
        for rows in _chunk_slices(texts, CHUNK_BYTES):
            word_lists = pc.ascii_split_whitespace(texts[rows])
            encoded.append(word_lists.flatten().dictionary_encode())
            counts.append(word_lists.value_lengths().to_numpy())
        words = pa.concat_arrays(encoded)
        return cls(words.dictionary, words.indices.to_numpy(), np.concatenate(counts))

    def folded(self) -> "Words":
        """Lowercase the words and strip punctuation, dropping any that become empty."""
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(self.spellings), r"[^\pL\pM\pN]+", ""
        )
        return Words(normalised, self.index, self.counts)

    def spelling_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each entry in `spellings`."""
        raw = self.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.spelling_hashes()[self.index]

    def lengths(self) -> np.ndarray:
        """Return the number of code points in each word."""
        return pc.utf8_length(self.spellings).to_numpy()[self.index]

    def count_characters(self, characters: str) -> np.ndarray:
        """Count occurrences of the given ASCII characters in each text's words."""
        byte_mask = np.zeros(256, bool)
        byte_mask[list(characters.encode("ascii"))] = True
        sizes = pc.binary_length(self.spellings).to_numpy()
        return segment_sums(
            segment_sums(byte_mask[concat_to_numpy(self.spellings)], sizes)[self.index],
            self.counts,
        )
