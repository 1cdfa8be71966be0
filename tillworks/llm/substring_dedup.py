"""Exact substring deduplication using a distributed sparse suffix array.

A *window* is a ``min_length``-byte substring of one text. Its *seed* is its minimizer (the short
substring with the lowest hash), and its *anchor* is the position of that seed. Equal windows have
equal seeds at the same offset, and adjacent windows usually share an anchor, so it is enough to
sort the suffixes at the anchors, grouped by seed:

1. Count the seeds. Only windows whose seed occurs more than once are duplicate candidates, and
   only their bytes are shuffled.
2. Shuffle each anchor by seed along with its *segment*, the bytes that its windows cover.
3. For each seed, sort the suffixes at its anchors and the reversed prefixes before them. The two
   LCP arrays determine exactly which windows are equal; the earliest is the first occurrence.
4. Remove every candidate window that is not a first occurrence from its text.

To handle skew, the windows of a hot seed are re-anchored with seeds nearly as long as the window.
These extend past a common passage into the surrounding text, which separates its occurrences.

Hashes are used only for partitioning. Window equality is decided by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    Columns,
    to_binary_array,
    byte_view,
    map_groups,
    map_texts,
    columns_to_numpy,
    lengths_to_offsets,
    find_run_starts,
)
from tillworks.llm.hashing import PrefixHashes, mix_hash_bits
from tillworks.llm.suffix_sort import Suffixes
from tillworks.llm.tables import (
    doc_id,
    id_order,
    row_key,
    without_broadcast,
    store,
    materialize_and_clean_up,
    ensure_materialized,
    text_bytes,
)

# Windows per chunk when finding anchors, sized to keep the arrays in the CPU cache.
_CHUNK_WINDOWS = 1 << 15
# Long seeds are counted after deduplication, so each distinct segment counts as this many anchors.
_ANCHORS_PER_DISTINCT_SEGMENT = 16

_WINDOW_RUN_SCHEMA = "row_key long, start int, stop int, seed long, anchors int"
_EXCERPT_SCHEMA = (
    "id_order long, row_key long, start int, stop int, crowded boolean, text binary"
)
_SEGMENT_SCHEMA = (
    "seed long, id_order long, row_key long, start int, anchor int, text binary"
)
_CLEANED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, min_length: int = 100, max_anchors: int = 4096
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also starts earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Null
    ids sort last, and ties on id are broken by storage order. Substrings are matched against the
    original input; they may overlap but never cross document boundaries.

    Returns one row per input row: doc_id, n_bytes, the maximal ``removed`` spans (start, stop) and
    the ``kept`` bytes. A span may split a UTF-8 character. Short texts are returned unchanged and
    null texts as empty. A seed with more than ``max_anchors`` anchors is not sent to a single
    task: its windows are repartitioned by longer seeds, falling back to their own bytes. This
    does not affect the result.
    """
    docs = ensure_materialized(docs)
    texts = docs.select(row_key(docs), doc_id(), id_order(), text_bytes())

    def find_duplicate_windows() -> DataFrame:
        excerpts = _find_candidate_excerpts(texts, min_length, max_anchors)
        extract = partial(
            _extract_segments,
            length=min_length,
            seed_length=_short_seed_length(min_length),
        )
        segments = map_texts(excerpts.filter("NOT crowded"), extract, _SEGMENT_SCHEMA)
        reseeded, skewed = _segment_by_long_seeds(
            excerpts.filter("crowded"), min_length, max_anchors
        )
        first_windows = [
            store(
                _find_first_windows_by_sorting(
                    segments.unionByName(reseeded), min_length
                ),
                "fresh",
            ),
            store(_find_first_windows_by_aggregation(skewed, min_length), "fresh"),
        ]
        # First occurrences lie within candidate ranges, so sorted endpoints bound the duplicates.
        endpoints = (
            excerpts.select("row_key", "start", "stop")
            .union(first_windows[0])
            .union(first_windows[1])
        )
        return endpoints.groupBy("row_key").agg(
            F.flatten(F.collect_list(F.array("start", "stop"))).alias("ends")
        )

    duplicates = materialize_and_clean_up(
        docs.sparkSession, "repeats", find_duplicate_windows
    )
    annotated = texts.join(duplicates, "row_key", "left").select(
        "doc_id", "text", "ends"
    )
    return map_texts(
        annotated, partial(_remove_duplicate_spans, length=min_length), _CLEANED_SCHEMA
    )


def _find_candidate_excerpts(
    texts: DataFrame, length: int, max_anchors: int
) -> DataFrame:
    """Return the runs of windows whose seeds occur more than once, with their bytes."""

    def find_candidates() -> DataFrame:
        find_runs = partial(_find_window_runs, length=length)
        runs = store(
            map_texts(texts.select("row_key", "text"), find_runs, _WINDOW_RUN_SCHEMA),
            "seeds",
        )
        counts = (
            runs.groupBy("seed")
            .agg(F.sum("anchors").alias("total"))
            .filter("total > 1")
        )
        repeated_seeds = counts.select(
            "seed", (F.col("total") > max_anchors).alias("crowded")
        )
        return (
            runs.join(store(repeated_seeds, "repeated-seeds"), "seed")
            .groupBy("row_key")
            .agg(F.collect_list(F.struct("start", "stop", "crowded")).alias("suspects"))
        )

    candidates = materialize_and_clean_up(
        texts.sparkSession, "suspects", find_candidates
    )
    annotated = texts.join(without_broadcast(candidates), "row_key")
    return store(
        map_texts(
            annotated, partial(_extract_excerpts, length=length), _EXCERPT_SCHEMA
        ),
        "excerpts",
    )


def _segment_by_long_seeds(
    excerpts: DataFrame, length: int, max_anchors: int
) -> list[DataFrame]:
    """Return the first copy of each long-seed segment, split into sortable and skewed groups."""
    extract = partial(
        _extract_segments, length=length, seed_length=length - length // 8
    )
    deduplicated = (
        map_texts(excerpts, extract, _SEGMENT_SCHEMA)
        .groupBy("seed", "anchor", "text")
        .agg(F.min(F.struct("id_order", "row_key", "start")).alias("first"))
    )
    segments = store(
        deduplicated.select("seed", "first.*", "anchor", "text"), "segments"
    )
    max_segments = max(max_anchors // _ANCHORS_PER_DISTINCT_SEGMENT, 1)
    hot_seeds = store(
        segments.groupBy("seed").count().filter(F.col("count") > max_segments),
        "crowded-seeds",
    )
    return [segments.join(hot_seeds, "seed", how) for how in ("anti", "semi")]


def _find_first_windows_by_sorting(segments: DataFrame, length: int) -> DataFrame:
    find_unseen = partial(_find_unseen_windows, length=length)
    sort_cols = ["id_order", "row_key", "start"]
    return map_groups(
        segments, ["seed"], sort_cols, find_unseen, "row_key long, start int, stop int"
    )


def _find_first_windows_by_aggregation(segments: DataFrame, length: int) -> DataFrame:
    """Return each window's first occurrence, combining duplicates map-side before the shuffle."""
    shifts = F.sequence(F.lit(0), F.length("text") - length)
    position = F.struct(
        "id_order", "row_key", (F.col("start") + F.col("shift")).alias("start")
    )
    return (
        segments.withColumn("shift", F.explode(shifts))
        .groupBy(F.substring("text", F.col("shift") + 1, length))
        .agg(F.min(position).alias("first"))
        .selectExpr("first.row_key", "first.start", "first.start + 1 AS stop")
    )


def _short_seed_length(length: int) -> int:
    return -(-length // 3)


def _find_window_runs(batch: pa.RecordBatch, length: int) -> Columns:
    """Find runs of windows that share a seed. Periodic text yields one run with many anchors."""
    data, offsets = byte_view(batch["text"])
    runs = [np.zeros((5, 0), np.int64)]
    for text_idx, start, stop, _, seed in _find_anchors(
        data, offsets, length, _short_seed_length(length)
    ):
        run_starts = find_run_starts(text_idx, seed)
        counts = np.diff(run_starts, append=len(text_idx))
        runs.append(
            [
                text_idx[run_starts],
                start[run_starts],
                stop[run_starts + counts - 1],
                seed[run_starts],
                counts,
            ]
        )
    text_idx, start, stop, seed, counts = np.concatenate(runs, axis=1)
    return (
        batch["row_key"].take(text_idx),
        start - offsets[text_idx],
        stop - offsets[text_idx],
        seed,
        counts,
    )


def _extract_excerpts(batch: pa.RecordBatch, length: int) -> Columns:
    """Merge the adjacent candidate ranges of each text and extract their bytes."""
    texts = batch["text"].to_pylist()
    text_idx = batch["suspects"].value_parent_indices().to_numpy()
    candidates = pa.RecordBatch.from_struct_array(batch["suspects"].flatten())
    order = np.lexsort((candidates["start"].to_numpy(), text_idx))
    start, stop, is_skewed = columns_to_numpy(
        candidates.take(order), "start", "stop", "crowded"
    )
    gaps_before = np.cumsum(start != np.roll(stop, 1))
    run_starts = find_run_starts(text_idx, is_skewed, gaps_before)
    text_idx, start, stop = (
        text_idx[run_starts],
        start[run_starts],
        np.maximum.reduceat(stop, run_starts),
    )
    return (
        batch["id_order"].take(text_idx),
        batch["row_key"].take(text_idx),
        start,
        stop,
        is_skewed[run_starts],
        [
            texts[i][low : high + length - 1]
            for i, low, high in zip(text_idx, start, stop)
        ],
    )


def _extract_segments(batch: pa.RecordBatch, length: int, seed_length: int) -> Columns:
    """Return one row per anchor in the excerpts, keeping the first of any identical segments."""
    batch = batch.take(
        np.lexsort(columns_to_numpy(batch, "start", "row_key", "id_order"))
    )
    data, offsets = byte_view(batch["text"])
    content, first_seen = data.tobytes(), {}
    for anchors in _find_anchors(data, offsets, length, seed_length):
        for text_idx, start, stop, anchor_pos, seed in anchors.T.tolist():
            first_seen.setdefault(
                content[start : stop + length - 1], (text_idx, start, anchor_pos, seed)
            )
    text_idx, start, anchor_pos, seed = np.array(list(first_seen.values())).T
    return (
        seed,
        batch["id_order"].take(text_idx),
        batch["row_key"].take(text_idx),
        batch["start"].to_numpy()[text_idx] + start - offsets[text_idx],
        anchor_pos - start,
        list(first_seen),
    )


def _find_unseen_windows(
    batch: pa.RecordBatch, bounds: np.ndarray, length: int
) -> Columns:
    """Return the ranges of windows that occur in no earlier segment.

    Each seed's segments must be sorted in corpus order.
    """
    _, unique_idx = np.unique(
        batch["text"].dictionary_encode().indices, return_index=True
    )
    batch = batch.take(unique_idx)
    bounds = np.searchsorted(unique_idx, bounds)
    data, offsets = byte_view(batch["text"])
    prefix_lengths = batch["anchor"].to_numpy()
    anchors = offsets[:-1] + prefix_lengths
    suffix_lengths = offsets[1:] - anchors
    forward, forward_lcp = Suffixes(data, anchors, suffix_lengths).sort(bounds)
    backward, backward_lcp = Suffixes(
        data[::-1], len(data) - anchors, prefix_lengths
    ).sort(bounds)

    is_unseen = np.zeros(len(data) + 1, bool)
    window_ids = np.empty(len(anchors), np.int64)
    for shift in range(prefix_lengths.max() + 1):
        # Label the windows starting `shift` bytes before their anchor; equal windows share an id.
        window_ids[forward] = np.cumsum(forward_lcp < length - shift) << 32
        window_ids[backward] += np.cumsum(backward_lcp < shift)
        valid_idx = np.flatnonzero(
            (prefix_lengths >= shift) & (suffix_lengths >= length - shift)
        )
        _, first_idx = np.unique(window_ids[valid_idx], return_index=True)
        is_unseen[anchors[valid_idx[first_idx]] - shift] = True

    unseen_pos = np.flatnonzero(is_unseen)
    segment_idx = np.searchsorted(offsets, unseen_pos, side="right") - 1
    run_starts = find_run_starts(segment_idx, unseen_pos - np.arange(len(unseen_pos)))
    segment_idx = segment_idx[run_starts]
    start = (
        batch["start"].to_numpy()[segment_idx]
        + unseen_pos[run_starts]
        - offsets[segment_idx]
    )
    return (
        batch["row_key"].take(segment_idx),
        start,
        start + np.diff(run_starts, append=len(unseen_pos)),
    )


def _remove_duplicate_spans(batch: pa.RecordBatch, length: int) -> Columns:
    data, offsets = byte_view(batch["text"])
    text_idx = batch["ends"].value_parent_indices().to_numpy()
    endpoints = np.sort(batch["ends"].flatten().to_numpy() + offsets[text_idx])
    nonempty = endpoints[::2] < endpoints[1::2]
    text_idx = text_idx[::2][nonempty]
    start = endpoints[::2][nonempty]
    stop = endpoints[1::2][nonempty] + length - 1
    run_starts = find_run_starts(text_idx, np.cumsum(start > np.roll(stop, 1)))
    text_idx = text_idx[run_starts]
    start = start[run_starts]
    stop = np.maximum.reduceat(stop, run_starts)

    spans = pa.StructArray.from_arrays(
        [start - offsets[text_idx], stop - offsets[text_idx]], ["start", "stop"]
    )
    span_bounds = np.searchsorted(text_idx, np.arange(len(offsets)))
    kept_offsets = offsets - lengths_to_offsets(stop - start)[span_bounds]
    run_lengths = np.diff(
        np.stack([start, stop], axis=1).ravel(), prepend=0, append=len(data)
    )
    is_kept = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return (
        batch["doc_id"],
        np.diff(offsets),
        pa.ListArray.from_arrays(span_bounds, spans),
        to_binary_array(data[is_kept], kept_offsets),
    )


def _find_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int, seed_length: int
) -> Iterator[np.ndarray]:
    """Yield the anchors of all windows of the texts in ``data``, using the leftmost seed on ties.

    Each chunk has five rows: text index, start and stop of the range of window start offsets,
    anchor position, and seed. An anchor whose windows span two chunks appears in both.
    """
    pos_mask = np.uint64((1 << (_CHUNK_WINDOWS + length).bit_length()) - 1)
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_WINDOWS):
        chunk = data[chunk_start : chunk_start + _CHUNK_WINDOWS + length - 1]
        seeds = mix_hash_bits(
            PrefixHashes(chunk).of(slice(-seed_length), slice(seed_length, None))
        )
        packed = seeds & ~pos_mask | np.arange(len(seeds), dtype=np.uint64)
        minimizers = _sliding_minimum(packed, length - seed_length + 1)
        start = find_run_starts(minimizers)
        anchor_pos = (minimizers[start] & pos_mask).view(np.int64)

        # The texts were scanned as one buffer, so drop windows that cross a text boundary.
        text_idx = np.searchsorted(offsets, chunk_start + anchor_pos, side="right") - 1
        stop = np.minimum(
            chunk_start + np.append(start[1:], len(minimizers)),
            offsets[text_idx + 1] - length + 1,
        )
        start = np.maximum(chunk_start + start, offsets[text_idx])
        anchors = np.stack(
            [
                text_idx,
                start,
                stop,
                chunk_start + anchor_pos,
                seeds[anchor_pos].view(np.int64),
            ]
        )
        yield anchors[:, start < stop]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
