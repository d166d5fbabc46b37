"""Best-fit bin packing of chunks into training sequences, in bulk-synchronous passes.

Each pass range-sorts the pending chunks together with the gaps (remaining capacity) of the open
sequences, by descending size. A scan in that order matches each chunk to the smallest free gap that
fits it. When several chunks compete for a gap, rank breaks the tie and the others move to the next
larger gaps. The gaps are then updated, and unmatched chunks are retried in the next pass.

The scan works like bracket matching, where a gap opens and a chunk closes. A running total across
the range partitions gives each row its depth, and a chunk matches the preceding row at the same
depth. Each depth has at most one gap and one chunk per size, so no task gets a large group.

A new sequence is opened only if a lower bound proves the existing gaps insufficient. Passes are
planned from size histograms, whose length is bounded by the capacity regardless of the chunk count.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
    zeroifnull,
)

from starforge.llm.documents import unique_column_name
from starforge.operators.frames import union_all
from starforge.operators.windows import with_running_totals
from starforge.scratch import (
    build_and_materialize,
    materialize_with_metrics,
    eager_shuffle_cleanup,
)

SEQUENCE_TOKENS = 4096

# Row types in the packing state. A gap sorts before a pending chunk of the same size.
_GAP, _WAITING, _PLACED = range(3)
_ROWS_PER_TASK = 1_000_000


def pack_best_fit(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a `sequence_id` and the `offset` at which its `length` tokens start.

    The chunks in a sequence are contiguous from offset 0 and total at most `capacity` tokens. Each
    row is a separate chunk, even if it is a duplicate or contains nulls, but its length must be
    between 1 and `capacity`. Chunks of equal length are ranked in storage order.
    Existing columns with the output names are replaced, and empty input produces no rows.
    """
    spark = chunks.sparkSession
    row_id_col = unique_column_name(chunks, "number")
    # Materialize the row ids so that they stay stable across task retries.
    indexed_chunks, metrics = materialize_with_metrics(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        ),
        unfit=F.count("*") - count_if(col("length").between(1, capacity)),
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces have no length between 1 and {capacity}."
        )

    size = col("length").cast("bigint").alias("size")
    state = indexed_chunks.select(
        lit(_WAITING).alias("kind"), col(row_id_col).alias("id"), size
    )
    placed_dfs, n_sequences = [], 0
    gaps, waiting = _counts_by_size(state, capacity)
    while waiting.any() or not placed_dfs:
        n_new = min_new_sequences(gaps, waiting)
        new_sequences = _empty_sequences(spark, n_sequences, n_new, capacity)
        gaps[capacity] += n_new
        n_sequences += n_new
        with eager_shuffle_cleanup(spark):
            pass_input = state.select("kind", "id", "size").unionByName(new_sequences)
            state = build_and_materialize(
                spark, partial(_run_packing_pass, pass_input, gaps, waiting)
            )
        placed_dfs.append(state.filter(col("kind") == _PLACED))
        gaps, waiting = _counts_by_size(state, capacity)
    assignments = union_all(placed_dfs).select(
        col("id").alias(row_id_col), "sequence_id", "offset"
    )
    return indexed_chunks.join(assignments, row_id_col).drop(row_id_col)


def min_new_sequences(gaps: np.ndarray, waiting: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, given gap and chunk counts by size.

    For any size, the gaps at least that large must provide enough total tokens, and enough slots
    of that size, for all chunks at least that large.
    """
    capacity = len(gaps) - 1
    sizes = np.arange(len(gaps))
    gap_suffix_sums, waiting_suffix_sums, token_deficit = (
        np.cumsum(counts[::-1])[::-1]
        for counts in (gaps, waiting, (waiting - gaps) * sizes)
    )
    slot_bounds = (
        -(
            (gap_suffix_sums[size::size].sum() - waiting_suffix_sums[size])
            // (capacity // size)
        )
        for size in np.flatnonzero(waiting)
    )
    return int(max(0, -(-token_deficit.max() // capacity), *slot_bounds))


def _counts_by_size(state: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros((2, capacity + 1), np.int64)
    active_rows = state.filter(col("kind") != _PLACED)
    for kind, size, count in active_rows.groupBy("kind", "size").count().collect():
        counts[kind, size] = count
    return counts


def _empty_sequences(
    spark: SparkSession, start_id: int, count: int, capacity: int
) -> DataFrame:
    ids = spark.range(
        start_id, start_id + count, numPartitions=1 + count // _ROWS_PER_TASK
    )
    return ids.select(
        lit(_GAP).alias("kind"), "id", lit(capacity).cast("bigint").alias("size")
    )


def _run_packing_pass(
    contenders: DataFrame, gaps: np.ndarray, waiting: np.ndarray
) -> DataFrame:
    return _update_gaps(
        _match_pieces_to_gaps(*_build_candidates(contenders, gaps, waiting)),
        capacity=len(gaps) - 1,
    )


def _build_candidates(
    state: DataFrame, gaps: np.ndarray, waiting: np.ndarray
) -> tuple[DataFrame, int]:
    """Return the pending chunks plus one row per `slot` of each usable gap, and the row count.

    A gap gets as many slots as it is guaranteed to fit at once, whichever chunks are assigned.
    When gaps are plentiful, wider slots keep the slot count close to the chunk count.
    """
    sizes = np.arange(len(gaps))
    lengths = np.flatnonzero(waiting)
    min_length = int(lengths.min(initial=len(gaps)))
    max_length = int(lengths.max(initial=1))
    usable_gaps = gaps * (sizes >= min_length)
    n_waiting = int(waiting.sum())
    slot_width = max(max_length, int(usable_gaps @ sizes) // max(1, 2 * n_waiting))
    is_gap = col("kind") == _GAP
    size = col("size")
    n_slots = when(is_gap & (size > slot_width), floor(size / slot_width)).otherwise(1)
    candidates = state.filter(
        (col("kind") == _WAITING) | (is_gap & (size >= min_length))
    )
    n_candidates = n_waiting + int(usable_gaps @ np.maximum(sizes // slot_width, 1))
    return (
        candidates.withColumn("slot", explode(sequence(lit(1), n_slots))),
        n_candidates,
    )


def _match_pieces_to_gaps(candidates: DataFrame, n_candidates: int) -> DataFrame:
    """Add `sequence_id` and `room`: a gap's own id and size, or those of a chunk's matched gap."""
    is_gap = col("kind") == _GAP
    sort_keys = [desc("size"), "kind", "id", "slot"]
    with_depth = with_running_totals(
        candidates, [], sort_keys, n_candidates, free=when(is_gap, 1).otherwise(-1)
    )
    depth_window = Window.partitionBy(col("free") + (~is_gap).cast("int")).orderBy(
        *sort_keys
    )
    match_columns = {
        name: when(is_gap, col(source)).otherwise(lag(source).over(depth_window))
        for name, source in (("sequence_id", "id"), ("room", "size"))
    }
    return with_depth.withColumns(match_columns).filter(col("slot") == 1)


def _update_gaps(matches: DataFrame, capacity: int) -> DataFrame:
    """Return the next state: remaining gaps, newly placed chunks and chunks still pending."""
    is_gap = col("kind") == _GAP
    is_unmatched = isnull("sequence_id")
    # A sequence's gap sorts after its new chunks. Each unmatched chunk is its own window partition.
    preceding_window = (
        Window.partitionBy(is_unmatched, coalesce("sequence_id", "id"))
        .orderBy(desc("kind"), desc("size"), "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_capacity = col("room") - zeroifnull(F.sum("size").over(preceding_window))
    return matches.withColumn("left", remaining_capacity).select(
        when(is_gap | is_unmatched, col("kind")).otherwise(_PLACED).alias("kind"),
        "id",
        when(is_gap, col("left")).otherwise(col("size")).alias("size"),
        "sequence_id",
        (capacity - col("left")).alias("offset"),
    )
