"""Deduplicate long substrings across a corpus with suffix arrays, keeping the first occurrence.

Only suffixes that may share their first `min_bytes` need to be sorted together, so Spark shuffles
them as text fragments into buckets (the `lot` column) keyed by the anchor of those bytes. Each task
combines whole buckets into a block, builds its suffix array in chunks, and compares adjacent
entries to find repeats. A suffix with a unique anchor cannot match, so it is not sent to a bucket.

A skewed anchor, with too much text for one bucket, is salted across several (flagged `crowded`).
Each is deduplicated independently, and the remaining text is bucketed again with longer anchors
until no skewed buckets remain.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from starforge.llm.anchors import AnchorFinder, AnchorRuns
from starforge.llm.arrays import (
    group_start_mask,
    from_buffer,
    counts_to_offsets,
    concat_ranges,
    slice_by_size,
    text_slices,
    to_buffer,
    rebatch_by_key,
)
from starforge.llm.documents import (
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from starforge.llm.suffix_array import find_later_occurrences
from starforge.operators.frames import named, union_all
from starforge.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    eager_shuffle_cleanup,
)

MIN_BYTES = 100
BUCKET_BYTES = 2**19
BLOCK_BYTES = 2**21
# Anchor length as a fraction of the window, per pass. Later passes use the whole window.
_ANCHOR_FRACTIONS = (0.32, 0.7, 0.9)

# A fragment's position. Sorting by these columns gives corpus order.
_POSITION_COLUMNS = ["doc", "text_hash", "start"]
_POSITION_SCHEMA = "doc bigint, text_hash bigint, start bigint"
_OUTSIDE, _FIRST, _REPEAT = range(3)


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, lot_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add the maximal byte ranges `removed` from each text, and the binary `remainder`.

    A byte is removed if it is part of a substring of `min_bytes` that also occurs earlier, either
    in a document with a smaller id or at a lower offset in the same document. Substrings may
    overlap, are matched against the original input, and never span documents. Removal is
    byte-level, so the remainder may not be valid UTF-8.

    Null text is treated as empty. Null ids sort first, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    Existing columns with the output names are overwritten. Empty input returns no rows.
    """
    if min_bytes < 2 or lot_bytes < 4 * min_bytes:
        raise ValueError(
            "Strings need two bytes or more, and a lot must hold several of them."
        )
    fragments = docs.select(
        *named(_document_key_columns()), lit(0).cast("bigint").alias("start"), _bytes()
    )
    pass_results = []
    with eager_shuffle_cleanup(docs.sparkSession):
        for seed, fraction in enumerate(
            itertools.chain(_ANCHOR_FRACTIONS, itertools.repeat(1))
        ):
            anchor_finder = AnchorFinder(
                min_bytes, max(1, round(fraction * min_bytes)), seed
            )
            candidates = _find_candidate_runs(
                fragments, anchor_finder, min_bytes, lot_bytes
            )
            ranges, metrics = materialize_with_metrics(
                _find_repeated_ranges(fragments, candidates, min_bytes),
                undecided=count("bytes"),
            )
            release(candidates)
            pass_results.append(ranges)
            if not metrics["undecided"]:
                break
            fragments = ranges.filter(isnotnull("bytes")).drop("end")

        doc_col, hash_col, spans_col = (
            unique_column_name(docs, name) for name in ("doc", "text_hash", "spans")
        )
        repeats = (
            union_all(pass_results).filter(isnull("bytes")).groupBy("doc", "text_hash")
        )
        span_lists = repeats.agg(collect_list(struct("start", "end")))
        spans_by_doc = materialize(span_lists.toDF(doc_col, hash_col, spans_col))
    release(*pass_results)
    keyed = docs.withColumns(
        dict(zip((doc_col, hash_col), _document_key_columns().values()))
    )
    joined = keyed.join(spans_by_doc, [doc_col, hash_col], "left")
    deduplicated = with_struct_fields(
        joined, _remove_spans(_bytes(), col(spans_col)), ["removed", "remainder"]
    )
    return deduplicated.drop(doc_col, hash_col, spans_col)


def _document_key_columns() -> dict[str, Column]:
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(-(2**63)))
    return {"doc": doc_id, "text_hash": xxhash64(text_or_empty())}


def _bytes() -> Column:
    return text_or_empty().cast("binary").alias("bytes")


def _find_candidate_runs(
    fragments: DataFrame, anchoring: AnchorFinder, length: int, lot_bytes: int
) -> DataFrame:
    """Return each fragment's `runs` whose anchor occurs more than once, with their bucket keys."""
    schema = f"{_POSITION_SCHEMA}, offset bigint, n_bytes bigint, anchor bigint, recurs boolean"
    runs = materialize(
        fragments.mapInArrow(
            partial(_find_runs, anchoring=anchoring, length=length), schema
        )
    )
    # A run in which the anchor recurs counts twice.
    anchor_stats = runs.groupBy("anchor").agg(
        F.sum(1 + col("recurs").cast("int")).alias("occurrences"),
        ceil(F.sum("n_bytes") / lot_bytes).alias("n_lots"),
    )
    shared_anchors = materialize(
        anchor_stats.filter(col("occurrences") > 1).drop("occurrences")
    )
    salt = pmod(xxhash64(*_POSITION_COLUMNS, "offset", "anchor"), col("n_lots"))
    bucket = col("anchor").bitwiseXOR(salt)
    is_skewed = col("n_lots") > 1
    run = struct("offset", "n_bytes", bucket.alias("lot"), is_skewed.alias("crowded"))
    candidates = materialize(
        runs.join(shared_anchors, "anchor")
        .groupBy(*_POSITION_COLUMNS)
        .agg(collect_set(run).alias("runs"))
    )
    release(runs, shared_anchors)
    return candidates


def _find_repeated_ranges(
    fragments: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Return the `start` and `end` of repeated ranges and of unresolved ranges in skewed buckets.

    Unresolved ranges keep their `bytes` for the next pass. For repeats, `bytes` is null.
    """
    find_repeats = partial(_find_repeats_in_buckets, length=length)
    # A single, identically typed key lets deduplication and the join share one shuffle of the text.
    join_key = (
        struct(*_POSITION_COLUMNS).cast(f"struct<{_POSITION_SCHEMA}>").alias("place")
    )
    return (
        fragments.select(join_key, "bytes")
        .dropDuplicates(["place"])
        .join(candidates.select(join_key, "runs"), "place")
        .select("place.*", "bytes", "runs")
        .mapInArrow(
            _extract_run_bytes,
            f"{_POSITION_SCHEMA}, lot bigint, crowded boolean, bytes binary",
        )
        .repartition("lot")
        .sortWithinPartitions("lot")
        .mapInArrow(find_repeats, f"{_POSITION_SCHEMA}, end bigint, bytes binary")
    )


def _places(
    batch: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the position columns of the given rows, with `offsets` added to `start`."""
    positions = {name: batch[name].to_numpy()[rows] for name in _POSITION_COLUMNS}
    return positions | {"start": positions["start"] + offsets}


def _find_runs(
    batches: Iterator[pa.RecordBatch], anchoring: AnchorFinder, length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_iter = anchoring.runs(*to_buffer(batch["bytes"]))
        while chunks := list(itertools.islice(run_iter, 32)):
            runs = AnchorRuns(*map(np.concatenate, zip(*chunks)))
            yield pa.record_batch(
                _places(batch, runs.row, 0)
                | {"offset": runs.offset, "n_bytes": runs.n_windows + length - 1}
                | {"anchor": runs.anchor, "recurs": runs.recurs}
            )


def _extract_run_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, text_starts = to_buffer(batch["bytes"])
        row_idx = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
        offset, n_bytes, bucket, is_skewed = map(
            np.asarray, batch["runs"].flatten().flatten()
        )
        for chunk in slice_by_size(n_bytes, BLOCK_BYTES // 4):
            run_bytes = _gather_byte_ranges(
                data, text_starts[row_idx[chunk]] + offset[chunk], n_bytes[chunk]
            )
            yield pa.record_batch(
                _places(batch, row_idx[chunk], offset[chunk])
                | {
                    "lot": bucket[chunk],
                    "crowded": is_skewed[chunk],
                    "bytes": run_bytes,
                }
            )


def _gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return from_buffer(
        data[concat_ranges(starts, sizes)], counts_to_offsets(sizes)
    ).cast(pa.binary())


def _find_repeats_in_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "lot"):
        bucket_bounds = np.append(
            np.flatnonzero(group_start_mask(batch["lot"].to_numpy())), len(batch)
        )
        for chunk in slice_by_size(
            np.diff(to_buffer(batch["bytes"])[1][bucket_bounds]), BLOCK_BYTES
        ):
            block = batch[bucket_bounds[chunk.start] : bucket_bounds[chunk.stop]]
            yield _find_repeats_in_block(
                block.sort_by([(name, "ascending") for name in _POSITION_COLUMNS]),
                length,
            )


def _find_repeats_in_block(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find the repeated and unresolved ranges in a block sorted in corpus order.

    The suffix array covers each distinct fragment once. A duplicate fragment would match its first
    occurrence at every suffix, so the whole fragment is reported as a repeat.
    """
    fragments = block["bytes"].dictionary_encode()
    text, offsets = to_buffer(fragments.dictionary)
    sizes = np.diff(offsets)
    dict_indices = fragments.indices.to_numpy()
    first_rows = np.unique(dict_indices, return_index=True)[1]
    duplicate_rows = np.delete(np.arange(len(block)), first_rows)

    window_starts = concat_ranges(offsets[:-1], sizes - length + 1)
    status = np.full(len(text), _OUTSIDE, np.int8)
    status[window_starts] = _FIRST
    for repeat_starts in find_later_occurrences(text, window_starts, length):
        status[repeat_starts] = _REPEAT

    starts = np.flatnonzero(group_start_mask(status))
    n_bytes = np.diff(starts, append=len(text)) + length - 1
    fragment_idx = np.searchsorted(offsets, starts, "right") - 1
    is_unresolved = (status[starts] == _FIRST) & np.asarray(block["crowded"])[
        first_rows[fragment_idx]
    ]
    index_groups = np.flatnonzero(is_unresolved), np.flatnonzero(
        status[starts] == _REPEAT
    )
    output_idx = np.concatenate(index_groups)
    positions = _places(
        block,
        np.concatenate([first_rows[fragment_idx[output_idx]], duplicate_rows]),
        np.concatenate(
            [
                (starts - offsets[fragment_idx])[output_idx],
                np.zeros_like(duplicate_rows),
            ]
        ),
    )
    end = positions["start"] + np.concatenate(
        [n_bytes[output_idx], sizes[dict_indices[duplicate_rows]]]
    )
    unresolved_bytes = _gather_byte_ranges(
        text, starts[is_unresolved], n_bytes[is_unresolved]
    )
    repeat_nulls = pa.nulls(len(end) - len(unresolved_bytes), pa.binary())
    return pa.record_batch(
        positions
        | {"end": end, "bytes": pa.concat_arrays([unresolved_bytes, repeat_nulls])}
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the spans from the text, returning the merged ranges and the remaining bytes."""

    @arrow_udf("removed array<struct<start: bigint, end: bigint>>, remainder binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for rows in text_slices(texts, BLOCK_BYTES):
                yield _remove_spans_batch(texts[rows], span_lists[rows])

    return remove_spans_udf(text, spans)


def _remove_spans_batch(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    data, offsets = to_buffer(texts)
    row_idx = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0))
    starts, ends = (
        np.sort(offsets[row_idx] + field.to_numpy())
        for field in spans.flatten().flatten()
    )
    is_range_start = group_start_mask(row_idx)
    is_range_start[1:] |= starts[1:] > ends[:-1]
    row_idx, starts, ends = (
        row_idx[is_range_start],
        starts[is_range_start],
        ends[np.roll(is_range_start, -1)],
    )

    bounds = np.column_stack([starts, ends]).ravel()
    lengths = np.diff(bounds, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    span_offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
    remainder = from_buffer(
        data[keep_mask], offsets - counts_to_offsets(ends - starts)[span_offsets]
    )
    merged = pa.StructArray.from_arrays(
        [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
    )
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(span_offsets, merged), remainder.cast(pa.binary())],
        ["removed", "remainder"],
    )
