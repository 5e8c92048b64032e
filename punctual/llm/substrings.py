"""Exact substring deduplication using super-k-mer partitioning.

A window is a run of k words, and its minimiser is the phrase within it that has the smallest hash.
Equal windows have equal minimisers, so they are shuffled to the same bucket. Consecutive windows
usually share a minimiser and are sent as one string, a super-k-mer, so each word is shuffled about
three times rather than k times. Each bucket sorts its windows and compares their words, so hash
collisions never cause a removal.

Two measures limit bucket skew. Each task deduplicates its own text map-side, so it emits a passage
once however many copies it has. The most common phrases are also excluded as minimisers, which
spreads out the many distinct windows that contain them. A bucket that is still oversized, because
a passage occurs in every task, deduplicates incrementally as it reads.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    lengths_of,
    to_list_array,
    is_run_start,
    group_indices,
    chunk_slices,
    apply_in_chunks,
    lookup_sorted,
    to_struct_array,
)
from punctual.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    with_document_key,
    sanitise_text,
)
from punctual.llm.words import Words, mix64
from punctual.operators.joins import aggregate_by_key
from punctual.session import default_settings, materialize_parquet

_PHRASE_WORDS = 5
_ROUTED_BYTES = 2**22
_BUCKETS_PER_TASK = 8
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The sampling rate (1 in N) and the sampled count at which a phrase is considered common. Like a
# range partitioner's sample, this only balances the buckets and does not affect the results.
_PHRASE_STRIDE, _COMMON_COUNT = 64, 16
_MAX_COMMON_PHRASES = 2**20
_NO_MINIMISER = np.uint64(2**64 - 1)

_REPEATED_SPANS_SCHEMA = "doc_order long, text_hash long, start long, end long"


@dataclass(frozen=True)
class Passages:
    """Word sequences, each with its document key and its word offset within that document."""

    words: Words
    doc_order: np.ndarray
    text_hash: np.ndarray
    offset: np.ndarray

    def origins(
        self, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each given word's document key and position within that document."""
        passage_indices = np.searchsorted(self.words.bounds, word_indices, "right") - 1
        positions = (
            self.offset[passage_indices]
            + word_indices
            - self.words.bounds[passage_indices]
        )
        return (
            self.doc_order[passage_indices],
            self.text_hash[passage_indices],
            positions,
        )

    def are_repeats(self, window_starts: np.ndarray, window: int) -> np.ndarray:
        """Return a mask of the windows that duplicate an earlier window in the corpus."""
        hashes = self.words.hash_runs(window_starts, window)
        sorted_hashes = np.sort(hashes)
        candidates, _ = lookup_sorted(
            np.unique(sorted_hashes[~is_run_start(sorted_hashes)]), hashes
        )
        is_duplicate = np.zeros(len(window_starts), bool)
        # On a hash collision, windows that differ from the earliest are retried without it.
        while len(candidates):
            doc_order, text_hash, starts = self.origins(window_starts[candidates])
            positions = np.array([text_hash, starts, doc_order])
            order = np.lexsort((*positions, hashes[candidates]))
            candidates = candidates[order]
            positions = positions[:, order]
            is_group_start = is_run_start(hashes[candidates])
            earliest = np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]
            is_equal = self._are_equal(
                window_starts[candidates], window_starts[candidates[earliest]], window
            )
            is_later = (positions != positions[:, earliest]).any(axis=0)
            is_duplicate[candidates[is_equal & is_later]] = True
            candidates = candidates[~is_equal]
        return is_duplicate

    def _are_equal(
        self, window_starts: np.ndarray, other_starts: np.ndarray, window: int
    ) -> np.ndarray:
        """Compare windows word by word. `other_starts` must be a subset of `window_starts`."""
        covered = np.flatnonzero(
            _coverage_mask(
                window_starts, window_starts + window, len(self.words.starts)
            )
        )
        codes = np.zeros(len(self.words.starts), np.int32)
        codes[covered] = self.words.spelled(covered).dictionary_encode().indices
        is_equal = np.ones(len(window_starts), bool)
        for offset in range(window):
            is_equal &= codes[window_starts + offset] == codes[other_starts + offset]
        return is_equal

    def spans(self, window_starts: np.ndarray, window: int) -> pa.RecordBatch:
        """Return the word spans these windows cover, one row per run of consecutive windows."""
        doc_order, text_hash, starts = self.origins(window_starts)
        run_starts = np.flatnonzero(
            is_run_start(starts - np.arange(len(starts)), doc_order, text_hash)
        )
        ends = (
            starts[run_starts]
            + np.diff(run_starts, append=len(window_starts))
            + window
            - 1
        )
        columns = [
            doc_order[run_starts],
            text_hash[run_starts],
            starts[run_starts],
            ends,
        ]
        return pa.record_batch(columns, [*DOCUMENT_KEY, "start", "end"])


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that marks the positions covered by any span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


@dataclass(frozen=True)
class _Router:
    """Maps documents to super-k-mer payloads, and reduces a bucket's payloads to repeated spans."""

    window: int
    buckets: int
    bucket_bytes: int
    common_phrases: Broadcast[np.ndarray]

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(lengths_of(batch["text"]), _ROUTED_BYTES):
                all_keys = [batch[name][chunk].to_numpy() for name in DOCUMENT_KEY]
                keys, unique_indices = np.unique(all_keys, axis=1, return_index=True)
                words = Words.of(batch["text"][chunk].take(unique_indices))
                passages = Passages(
                    words, *keys, np.zeros(len(unique_indices), np.int64)
                )
                window_starts, passage_indices = passages.words.windows(self.window)
                is_duplicate = passages.are_repeats(window_starts, self.window)
                local_spans = passages.spans(window_starts[is_duplicate], self.window)
                # Spans resolved map-side pass through the reducer unchanged, so any bucket works.
                span_buckets = (
                    keys[1][0] % self.buckets + np.arange(len(local_spans))
                ) % self.buckets
                tables = [
                    self._parcels(
                        passages,
                        window_starts[~is_duplicate],
                        passage_indices[~is_duplicate],
                    ),
                    pa.table(
                        local_spans.append_column("bucket", pa.array(span_buckets))
                    ),
                ]
                yield from pa.concat_tables(
                    tables, promote_options="default"
                ).to_batches()

    def _minimisers(self, words: Words, window_starts: np.ndarray) -> np.ndarray:
        """Return each window's minimum uncommon phrase hash, or its own hash if all are common."""
        phrase_length = min(_PHRASE_WORDS, self.window)
        min_hashes = words.hash_runs(
            np.arange(len(words.starts) - phrase_length + 1), phrase_length
        )
        min_hashes[lookup_sorted(self.common_phrases.value, min_hashes)[0]] = (
            _NO_MINIMISER
        )
        # Sliding minimum: each step doubles the number of phrases that each entry covers.
        num_covered = 1
        num_phrases = self.window - phrase_length + 1
        while step := min(num_covered, num_phrases - num_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            num_covered = num_covered + step
        min_hashes = min_hashes[window_starts]
        all_common = min_hashes == _NO_MINIMISER
        min_hashes[all_common] = words.hash_runs(window_starts[all_common], self.window)
        return min_hashes

    def _parcels(
        self, passages: Passages, first_words: np.ndarray, passage_indices: np.ndarray
    ) -> pa.Table:
        """Return one row per bucket, with its super-k-mers packed into a compressed payload."""
        minimisers = self._minimisers(passages.words, first_words)
        run_starts = np.flatnonzero(
            is_run_start(
                minimisers, first_words - np.arange(len(first_words)), passage_indices
            )
        )
        last_words = (
            first_words[run_starts]
            + np.diff(run_starts, append=len(first_words))
            + self.window
            - 2
        )
        buckets = (mix64(minimisers[run_starts]) % self.buckets).astype(np.int64)
        order = np.argsort(buckets, kind="stable")
        first_words = first_words[run_starts][order]
        last_words = last_words[order]
        buckets = buckets[order]
        starts = passages.words.starts[first_words]
        ends = passages.words.ends[last_words]
        data = passages.words.data.tobytes()
        super_kmers = [
            data[span] for span in map(slice, starts.tolist(), ends.tolist())
        ]
        origins = np.array([*passages.origins(first_words), ends - starts])
        bounds = np.append(np.flatnonzero(is_run_start(buckets)), len(buckets))
        bucket_ranges = list(zip(bounds[:-1], bounds[1:], strict=True))
        compress = zstandard.ZstdCompressor().compress
        text_payloads = [
            compress(b"".join(super_kmers[start:end])) for start, end in bucket_ranges
        ]
        origin_payloads = [
            compress(origins[:, start:end].tobytes()) for start, end in bucket_ranges
        ]
        columns = [
            buckets[bounds[:-1]],
            pa.array(text_payloads, "binary"),
            pa.array(origin_payloads, "binary"),
        ]
        return pa.table(columns, ["bucket", "texts", "origins"])

    def receive(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        buffer = bytearray()
        origins = []
        buffer_limit = 2 * self.bucket_bytes
        for batch in batches:
            yield batch.filter(pc.is_null(batch["texts"])).select(
                [*DOCUMENT_KEY, "start", "end"]
            )
            payloads = [
                batch[name].drop_null().to_pylist() for name in ("texts", "origins")
            ]
            for text_payload, origin_payload in zip(*payloads, strict=True):
                buffer += decompress(text_payload)
                origins.append(
                    np.frombuffer(decompress(origin_payload), np.int64).reshape(4, -1)
                )
                if len(buffer) > buffer_limit:
                    spans, buffer, origins = self._settled(buffer, origins)
                    buffer_limit = max(buffer_limit, 2 * len(buffer))
                    yield spans
        if origins:
            yield self._settled(buffer, origins)[0]

    def _settled(
        self, buffer: bytearray, origins: list[np.ndarray]
    ) -> tuple[pa.RecordBatch, bytearray, list[np.ndarray]]:
        """Return the repeated spans, and the super-k-mers that hold a window's first occurrence."""
        *positions, sizes = all_origins = np.hstack(origins)
        super_kmers = to_binary_array(
            np.frombuffer(buffer, np.uint8), lengths_to_offsets(sizes)
        )
        passages = Passages(Words.of(super_kmers), *positions)
        window_starts, passage_indices = passages.words.windows(self.window)
        is_duplicate = passages.are_repeats(window_starts, self.window)
        retained_indices = np.flatnonzero(np.bincount(passage_indices[~is_duplicate]))
        spans = passages.spans(window_starts[is_duplicate], self.window)
        return (
            spans,
            bytearray(flatten_bytes(super_kmers.take(retained_indices))[0]),
            [all_origins[:, retained_indices]],
        )


def _common_phrases(docs: DataFrame, phrase_length: int) -> np.ndarray:
    """Return the sorted hashes of phrases with roughly 1,000 or more occurrences, up to 8 MB."""

    def sample_phrase_hashes(texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts)
        phrase_starts, _ = words.windows(phrase_length)
        phrase_starts = phrase_starts[
            mix64(phrase_starts + len(words.data)) % _PHRASE_STRIDE == 0
        ]
        hashes = words.hash_runs(phrase_starts, phrase_length).view(np.int64)
        return to_list_array(hashes, np.searchsorted(phrase_starts, words.bounds))

    phrases = docs.select(
        apply_in_chunks(sample_phrase_hashes, "array<long>", sanitise_text()).alias(
            "phrases"
        )
    )
    by_phrase = phrases.select(F.explode_outer("phrases").alias("phrase")).groupBy(
        "phrase"
    )
    common_phrases = by_phrase.agg(F.count("phrase").alias("count")).filter(
        F.col("count") >= _COMMON_COUNT
    )
    top_phrases = (
        common_phrases.orderBy(F.desc("count")).limit(_MAX_COMMON_PHRASES).toArrow()
    )
    return np.sort(top_phrases["phrase"].to_numpy().view(np.uint64))


def repeated_spans(
    docs: DataFrame, window: int = 20, bucket_bytes: int = 2**22
) -> DataFrame:
    """Return the word spans covered by windows with an earlier occurrence, by document key.

    `start` and the exclusive `end` are word offsets. Spans may overlap. The bucket count is chosen
    so that each bucket receives about `bucket_bytes` of text.
    """
    phrase_length = min(_PHRASE_WORDS, window)
    (text_bytes,) = docs.agg(F.sum(F.octet_length("text"))).first()
    # On average, the number of windows per super-k-mer is half the number of phrases per window.
    replication_factor = 1 + 2 * (window - 1) / (window - phrase_length + 2)
    num_buckets = ceil((text_bytes or 1) * replication_factor / bucket_bytes)
    common_phrases = docs.sparkSession.sparkContext.broadcast(
        _common_phrases(docs, phrase_length)
    )
    router = _Router(window, num_buckets, bucket_bytes, common_phrases)

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return router.receive(batches)

    spans = (
        docs.select(*document_key(), sanitise_text().alias("text"))
        # Sort so that a retried task produces the same chunks regardless of input row order.
        .sortWithinPartitions(DOCUMENT_KEY)
        .mapInArrow(
            router.send,
            f"bucket long, texts binary, origins binary, {_REPEATED_SPANS_SCHEMA}",
        )
        .repartition(ceil(num_buckets / _BUCKETS_PER_TASK), "bucket")
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, _REPEATED_SPANS_SCHEMA)
    )
    # The shuffle files are much larger than the spans, so delete them once the spans are written.
    with default_settings(docs.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        return materialize_parquet(spans, "repeats")


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words.of(texts)
    offsets = words.bounds[group_indices(lengths_of(spans))]
    flat_spans = pc.list_flatten(spans)
    starts, ends = (
        offsets + pc.struct_field(flat_spans, field).to_numpy()
        for field in ("start", "end")
    )
    retained_indices = np.flatnonzero(~_coverage_mask(starts, ends, len(words.starts)))
    bounds = np.searchsorted(retained_indices, words.bounds)
    text = pc.binary_join(
        to_list_array(words.spelled(retained_indices), bounds), b" "
    ).view(pa.string())
    return to_struct_array(
        text=text, n_words=words.counts, n_removed=words.counts - np.diff(bounds)
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, bucket_bytes: int = 2**22
) -> DataFrame:
    """Remove every word covered by a run of `window` words that has an earlier occurrence.

    Occurrences are ordered by doc_id, then by word offset, then by the xxhash64 of the text. Null
    ids are treated as a single id that sorts last. Duplicates are detected in the original input,
    not in the text left after removal. Rows with the same id and text do not count as duplicates
    of each other; they get the same result.

    Returns one row per input row: `doc_id`, the remaining words joined by single spaces as `text`,
    `n_words` and `n_removed`. A null text has no words. Other columns are ignored.
    """
    spans = repeated_spans(docs, window, bucket_bytes)
    # A document's distinct spans are bounded by its length, even if its row is duplicated.
    distinct_spans = F.collect_set(F.struct("start", "end")).alias("spans")
    spans_by_document = aggregate_by_key(spans, DOCUMENT_KEY, distinct_spans)
    docs_with_spans = with_document_key(docs.select("doc_id", "text")).join(
        spans_by_document, DOCUMENT_KEY, "left"
    )
    schema = "text string, n_words long, n_removed long"
    result = apply_in_chunks(
        _remove_spans, schema, sanitise_text("row.text"), F.col("spans")
    )
    return docs_with_spans.select("row.doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )
