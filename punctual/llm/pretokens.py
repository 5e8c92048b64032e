"""Vectorised splitting of text batches into pre-tokens, and a cache of their token ids."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from punctual.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
)
from punctual.llm.words import hash_spans

# The GPT-2 split pattern, which was used to build the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
# Letters and numbers added after Unicode 16, the version that tiktoken uses for splitting.
_POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


@cache
def _character_classes() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _WHITE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    for hex_range in _POST_UNICODE_16_RANGES.split():
        first, _, last = hex_range.partition("-")
        char_classes[int(first, 16) : int(last or first, 16) + 1] = _OTHER
    return char_classes


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the `SPLIT_PATTERN` matches of all texts, and each text's offsets into those matches.

    The pattern depends only on neighbouring characters, so its rules can be vectorised.
    """
    data, offsets = flatten_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    char_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    char_classes = _character_classes().take(code_points)
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, offsets)] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before non-whitespace. A space joins the next token.
    last_whitespace = np.flatnonzero(
        (char_classes == _WHITE) & is_boundary[1:] & ~is_text_start[1:]
    )
    is_boundary[last_whitespace] = True
    is_boundary[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_start[matches + step]]
            matches = matches[code_points[matches + step] == letter]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    pretoken_offsets = char_offsets[is_boundary]
    return to_binary_array(data, pretoken_offsets), np.searchsorted(
        pretoken_offsets, offsets
    )


def _pad_groups(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return one row per group, truncated to `width` or padded with the group's last value."""
    return values[
        np.minimum(offsets[:-1, None] + np.arange(width), offsets[1:, None] - 1)
    ]


class MergeCache:
    """A fixed-size cache of token ids for short pre-tokens. A collision evicts the old entry."""

    SLOTS, KEY_BYTES, MOST_IDS = 2**20, 24, 10

    def __init__(self, max_token_id: int):
        self._keys = np.zeros((self.SLOTS, self.KEY_BYTES), np.uint8)
        self._ids = np.zeros(
            (self.SLOTS, self.MOST_IDS), np.min_scalar_type(max_token_id)
        )
        self._sizes, self._counts = np.zeros((2, self.SLOTS), np.uint8)

    def get(self, pretokens: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a cache-hit mask over the pre-tokens, and the token ids of the hits."""
        slots, sizes, keys = self._addresses(pretokens)
        is_hit = (self._sizes[slots] == sizes) & (self._keys[slots] == keys).all(axis=1)
        counts = self._counts[slots[is_hit]]
        ids = self._ids[slots[is_hit]][np.arange(self.MOST_IDS) < counts[:, None]]
        return is_hit, to_list_array(ids.astype(np.int32), lengths_to_offsets(counts))

    def put(self, pretokens: pa.Array, ids: pa.ListArray) -> None:
        slots, sizes, keys = self._addresses(pretokens)
        offsets = ids.offsets.to_numpy()
        cacheable = np.flatnonzero(
            (sizes <= self.KEY_BYTES) & (np.diff(offsets) <= self.MOST_IDS)
        )
        slots, first_per_slot = np.unique(slots[cacheable], return_index=True)
        to_insert = cacheable[first_per_slot]
        self._keys[slots], self._sizes[slots] = keys[to_insert], sizes[to_insert]
        self._ids[slots] = _pad_groups(ids.values.to_numpy(), offsets, self.MOST_IDS)[
            to_insert
        ]
        self._counts[slots] = np.diff(offsets)[to_insert]

    def _addresses(
        self, pretokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(pretokens)
        slots = hash_spans(data, offsets[:-1], offsets[1:]) % self.SLOTS
        return slots, np.diff(offsets), _pad_groups(data, offsets, self.KEY_BYTES)
