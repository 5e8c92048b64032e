"""Byte-level byte-pair encoding (BPE) and decoding as column expressions, using a rank file.

Text is split into pre-tokens, and each distinct pre-token in a batch is resolved in two tiers. A
minimal perfect hash handles those that are already single tokens. The rest are merged from their
bytes, lowest rank first, using a heap over a linked list, so even a very long one takes O(n log n)
time. Each worker caches its merge results in a table of about 50 MB.
"""

import base64
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from punctual.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    lengths_of,
    to_list_array,
    apply_in_chunks,
    matrix_to_lists,
    to_struct_array,
)
from punctual.llm.perfect_hash import PerfectHash
from punctual.llm.pretokens import MergeCache, split
from punctual.llm.rows import sanitise_text


def merge_bytes(ranks: dict[bytes, int], pretoken: bytes) -> tuple[int, ...]:
    """Apply BPE merges to a pre-token and return its token ids. Ties go to the leftmost pair."""
    size, get_rank = len(pretoken), ranks.get
    # The segment starting at byte i ends at ends[i], which is 0 once merged into the previous one.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(pretoken[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(pretoken[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(pretoken[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return tuple(
        [ranks[pretoken[start:end]] for start, end in enumerate(ends[:size]) if end]
    )


@dataclass(frozen=True)
class Vocabulary:
    """Token-to-id and id-to-token lookup tables built from a rank file."""

    ids: PerfectHash
    tokens: pa.Array

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Read a rank file. Each line holds a base64 token and its rank, which is also its id."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(f"{path} lacks a token for some single byte")
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        return cls(
            PerfectHash.of(
                pa.array(list(ranks)), np.array(list(ranks.values()), np.int32)
            ),
            pa.array([tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)]),
        )

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return dict(
            zip(self.ids.keys.to_pylist(), self.ids.values.tolist(), strict=True)
        )

    @cached_property
    def _memo(self) -> MergeCache:
        return MergeCache(len(self.tokens))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pretokens, offsets = split(texts)
        distinct = pretokens.dictionary_encode()
        ids = self._ids_of(distinct.dictionary).take(distinct.indices)
        return to_list_array(ids.flatten(), ids.offsets.to_numpy()[offsets])

    def _ids_of(self, pretokens: pa.Array) -> pa.ListArray:
        vocab_ids = self.ids.get(pretokens)
        hits = np.flatnonzero(vocab_ids >= 0)
        misses = np.flatnonzero(vocab_ids < 0)
        is_cached, cached_ids = self._memo.get(pretokens.take(misses))
        uncached = pretokens.take(misses[~is_cached])
        merges = [
            merge_bytes(self._ranks, pretoken) for pretoken in uncached.to_pylist()
        ]
        merged_ids = pa.array(merges, cached_ids.type)
        self._memo.put(uncached, merged_ids)
        ids = pa.concat_arrays(
            [matrix_to_lists(vocab_ids[hits, None]), cached_ids, merged_ids]
        )
        return ids.take(
            np.argsort(np.concatenate([hits, misses[is_cached], misses[~is_cached]]))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        return pc.binary_join(
            to_list_array(tokens, lengths_to_offsets(lengths_of(ids))), b""
        )

    def character_spans(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets in the decoded text, in code points.

        If a multi-byte character is split across tokens, each token's span includes that character.
        """
        data, offsets = flatten_bytes(self.tokens.take(ids))
        char_counts = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
        return char_counts[offsets[:-1]] - 1, char_counts[offsets[1:] - 1]


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer whose vocabulary, the size of the rank file, is broadcast once per worker."""

    vocabulary: Broadcast[Vocabulary]

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path) -> Self:
        return cls(spark.sparkContext.broadcast(Vocabulary.read(path)))

    def encode(self, text: str | Column = "text") -> Column:
        """Encode each row's full text as token ids. Null or empty text yields an empty array.

        Special tokens are not recognised and are encoded as ordinary text. Letter and number
        classes follow Unicode 16, as in tiktoken.
        """
        return apply_in_chunks(
            lambda texts: self.vocabulary.value.encode(texts),
            "array<int>",
            sanitise_text(text),
        )

    def decode(self, ids: str | Column) -> Column:
        """Decode token ids to bytes: empty for a null array, null if any id is null or unknown."""
        ids = F.col(ids) if isinstance(ids, str) else ids
        return apply_in_chunks(
            lambda chunk: self.vocabulary.value.decode(chunk), "binary", ids
        )

    def encode_checked(self, text: str | Column = "text") -> Column:
        """Return a struct of the token `ids` and a `round_trips` check, computed in one UDF."""

        def encode_and_verify(texts: pa.Array) -> pa.StructArray:
            ids = self.vocabulary.value.encode(texts)
            decoded = self.vocabulary.value.decode(ids)
            return to_struct_array(
                ids=ids, round_trips=pc.equal(decoded, texts.cast(pa.binary()))
            )

        return_type = "ids array<int>, round_trips boolean"
        return apply_in_chunks(encode_and_verify, return_type, sanitise_text(text))
