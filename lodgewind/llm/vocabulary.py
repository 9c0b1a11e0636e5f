"""Byte-level BPE vocabulary with end-of-word suffixes, loaded from a `tokenizers` JSON file."""

import json
import re
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from lodgewind.llm.arrays import (
    binary_array,
    concat_to_numpy,
    list_array,
    segment_offsets,
    run_starts,
    segment_sums,
)
from lodgewind.llm.pair_index import MergeTable
from lodgewind.runtime import register_module_by_value

register_module_by_value(__name__)

_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Split words into English contractions, letter runs, single digits and runs of other characters.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Model and special token options that must be disabled.
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_TOKEN_OPTIONS = ("single_word", "normalized")
# Printable Latin is already NFC-normalised, and its properties are stable across Unicode versions.
# Excludes the apostrophe and the dotted capital I, which lowercases to two characters.
_LATIN_WORD_PATTERN = r"^[!-&(-~\x{A1}-\x{12F}\x{131}-\x{17F}]*$"
# Character categories: letter (0), number (1) or other (-1).
_NUMBER_CATEGORY = 1
_LATIN_CATEGORIES = np.array(
    ["LN".find(unicodedata.category(chr(c))[0]) for c in range(0x180)], np.int8
)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a code point above 255."""
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _is_supported(spec: dict) -> bool:
    """Check whether `Vocabulary` supports the given tokenizer spec."""
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers")
    options = [spec["model"].get(name) for name in _MODEL_OPTIONS]
    options += [
        token[name] for token in spec["added_tokens"] for name in _TOKEN_OPTIONS
    ]
    match spec["model"], spec["normalizer"], steps, spec["decoder"]:
        case (
            {"type": "BPE", "end_of_word_suffix": str()},
            {"normalizers": normalisers},
            [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ],
            None,
        ):
            return (
                normalisers == _NORMALISERS
                and pattern == _PRETOKENIZER_PATTERN
                and not any(options)
            )
    return False


class Vocabulary:
    """Lookup tables for a tokenizer that lowercases, drops whitespace and marks word endings.

    `tokens` maps ids to token strings, `special_ids` maps special tokens to ids, and
    `token_bytes` is the number of bytes needed to store an id.
    """

    def __init__(self, path: str):
        text = Path(path).read_text(encoding="utf-8")
        spec = json.loads(text)
        if not _is_supported(spec):
            raise ValueError(
                f"{path} is no lower-casing byte-level BPE tokenizer with word ends"
            )
        self._normaliser = Tokenizer.from_str(text).normalizer
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }

        ids = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        id_to_token = {
            token_id: token for token, token_id in (ids | self.special_ids).items()
        }
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        self.token_bytes = 2 if len(self.tokens) <= 1 << 16 else 4
        self._inner_ids = np.array([ids[c] for c in _bytes_to_unicode()], np.int32)
        self._final_ids = np.array(
            [ids[c + suffix] for c in _bytes_to_unicode()], np.int32
        )
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        rows = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        self.merges = MergeTable(np.array(rows, np.int32).reshape(-1, 3))

    def pieces(self, words: pa.Array) -> pa.ListArray:
        """Normalise and pre-tokenize words, which must not contain ASCII whitespace."""
        is_latin = pc.match_substring_regex(words, _LATIN_WORD_PATTERN)
        for special_token in self.special_ids:
            is_latin = pc.and_not(is_latin, pc.match_substring(words, special_token))
        is_latin = is_latin.to_numpy(zero_copy_only=False)
        piece_lists = [
            self._latin_pieces(words.filter(is_latin)),
            self._any_pieces(words.filter(~is_latin)),
        ]
        indices = (
            np.where(
                is_latin, np.cumsum(is_latin), is_latin.sum() + np.cumsum(~is_latin)
            )
            - 1
        )
        return pa.concat_arrays(piece_lists).take(indices)

    def symbols(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened symbol ids before BPE merging, and the symbol count per piece."""
        lengths = pc.binary_length(pieces).to_numpy()
        raw = concat_to_numpy(pieces)
        ends = segment_offsets(lengths)[1:] - 1
        symbols = self._inner_ids[raw]
        symbols[ends] = self._final_ids[raw[ends]]

        special_index = pc.index_in(pieces, pa.array([*self.special_ids], pa.string()))
        is_special = special_index.is_valid().to_numpy(zero_copy_only=False)
        symbols[ends[is_special]] = np.take(
            [*self.special_ids.values()], special_index.drop_null()
        )
        keep_mask = np.repeat(~is_special, lengths)
        keep_mask[ends] = True
        return symbols[keep_mask], np.where(is_special, 1, lengths)

    def _latin_pieces(self, words: pa.Array) -> pa.ListArray:
        """Split Latin words at each digit and character category change, in one vectorised pass."""
        lowered = pc.utf8_lower(words)
        sizes = pc.binary_length(lowered).to_numpy()
        raw = concat_to_numpy(lowered)
        categories = _LATIN_CATEGORIES[
            np.frombuffer(raw.tobytes().decode().encode("utf-16-le"), "<u2")
        ]
        starts = np.zeros(len(raw) + 1, bool)
        starts[:-1][raw >> 6 != 0b10] = run_starts(categories) | (
            categories == _NUMBER_CATEGORY
        )
        starts[segment_offsets(sizes)] = True
        pieces = binary_array(raw, np.diff(np.flatnonzero(starts))).view(pa.string())
        return list_array(pieces, segment_sums(starts[:-1], sizes))

    def _any_pieces(self, words: pa.Array) -> pa.ListArray:
        """Split words one at a time with `tokenizers`, whose Unicode tables differ from Python's."""
        splitter = Split(Regex(_PRETOKENIZER_PATTERN), "removed", invert=True)
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        def pre_tokenize(part: str) -> list[str]:
            if part in self.special_ids:
                return [part]
            return [
                p
                for p, _ in splitter.pre_tokenize_str(
                    self._normaliser.normalize_str(part)
                )
            ]

        piece_lists = [
            [
                piece
                for part in special_pattern.split(word)
                for piece in pre_tokenize(part)
            ]
            for word in words.to_numpy(zero_copy_only=False)
        ]
        return pa.array(piece_lists, pa.list_(pa.string()))
