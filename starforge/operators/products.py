"""Iterative sparse matrix-vector multiplication with minimal shuffling.

Nodes are partitioned into blocks, one per Spark partition, with related nodes co-located. Matrix
entries are shuffled once and then cached alongside their block's vectors. Each multiplication
shuffles only one value per node and remote block that contributes to it.

An entry is stored in its source node's block. If the source is a hub, the entry is stored in its
target's block and the hub's value is sent there, so that no task gets all of a hub's entries.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import Any

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
)

from starforge.operators.frames import union_all
from starforge.operators.tasks import blocks
from starforge.operators.tasks.blocks import Arrays
from starforge.scratch import (
    materialize,
    materialize_with_count,
    release,
    create_scratch_folder,
)

ENTRIES_PER_BLOCK = 1_000_000
STEPS_PER_SAVE = 32

# `monotonically_increasing_id` stores the partition ID above this many low-order bits.
_PLACE_BITS = 33
_NUMPY_TYPES = {"int": "int32", "bigint": "int64", "double": "float64"}


def compute_block_count(spark: SparkSession, n_entries: int, smallest: int) -> int:
    """Return a count that bounds block size and uses all cores if each gets `smallest` entries."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_entries / smallest)
    )
    return max(1, usable_cores, math.ceil(n_entries / ENTRIES_PER_BLOCK))


def assign_node_ids(
    rows: DataFrame, order: Sequence[str], n_blocks: int, name: str
) -> DataFrame:
    """Range-partition by `order`, add node IDs that encode the block, and materialize the rows."""
    partitioned_df = rows.repartitionByRange(n_blocks, *order)
    return materialize(partitioned_df.withColumn(name, monotonically_increasing_id()))


class BlockMatrixIteration:
    """A block-partitioned matrix and its named vectors, cached until `close` is called.

    `nodes` has a `node` column from `assign_node_ids` and a double column per initial vector.
    `entries` is a materialized table of `target`, `source` and `value`; duplicates are summed. A
    hub is a node that is the source of more than `hub_entries` entries.

    All RDD records have the form `(block, (label, payload))`. Messages are labelled with the ID
    of the sending block.
    """

    def __init__(
        self, nodes: DataFrame, entries: DataFrame, n_blocks: int, hub_entries: int
    ):
        self._spark = nodes.sparkSession
        self._n_blocks = n_blocks
        self._steps = 0
        self._saved = None
        self._superseded = []
        counts_df = entries.groupBy("source").count()
        self._hubs, n_hubs = materialize_with_count(
            counts_df.filter(col("count") > hub_entries)
        )
        entries_rdd = self._dealt(self._placed(entries, n_hubs > 0), "entries")
        block_nodes_df = nodes.select(self._block("node").alias("block"), "*")
        self._vectors = _persist_rdd(self._dealt(block_nodes_df, "vectors"))

        def build_outgoing(block_id: int, block_data: dict) -> Iterator[tuple]:
            matrix = blocks.build_outgoing_matrix(
                block_id, block_data["vectors"]["node"], block_data["entries"]
            )
            yield block_id, ("matrix", matrix)

        def send_target_ids(block_id: int, block_data: dict) -> Iterator[tuple]:
            for peer, targets in blocks.split_by_target_block(
                block_data["matrix"], block_data["matrix"]["targets"]
            ):
                yield peer, (block_id, targets)

        def build_incoming(block_id: int, block_data: dict) -> Iterator[tuple]:
            node_ids = block_data.pop("vectors")["node"]
            entries = block_data.pop("entries")
            received_ids = [block_data[sender] for sender in sorted(block_data)]
            yield block_id, (
                "matrix",
                blocks.build_incoming_matrix(block_id, node_ids, entries, received_ids),
            )

        self._outgoing = _persist_rdd(
            self._each_block(build_outgoing, [entries_rdd, self._vectors])
        )
        target_ids_rdd = self._each_block(send_target_ids, [self._outgoing], sends=True)
        self._incoming = _persist_rdd(
            self._each_block(
                build_incoming, [entries_rdd, target_ids_rdd, self._vectors]
            )
        )

    def step(self, prepare: Callable[[Arrays], Arrays]) -> None:
        """Transform each block's vectors with `prepare` and add `product`, the matrix times the
        `operand` vector. The step is evaluated lazily, when metrics are collected."""

        def send(block_id: int, block_data: dict) -> Iterator[tuple]:
            partial_sums = blocks.multiply_matrix_vector(
                block_data["matrix"], prepare(block_data["vectors"])["operand"]
            )
            for peer, peer_sums in blocks.split_by_target_block(
                block_data["matrix"], partial_sums
            ):
                yield peer, (block_id, peer_sums.tobytes())

        def receive(block_id: int, block_data: dict) -> Iterator[tuple]:
            matrix = block_data.pop("matrix")
            previous_vectors = block_data.pop("vectors")
            vectors = {**prepare(previous_vectors), "node": previous_vectors["node"]}
            received = np.frombuffer(
                b"".join(block_data[sender] for sender in sorted(block_data))
            )
            inputs = np.concatenate([vectors["operand"], received])
            vectors["product"] = blocks.multiply_matrix_vector(
                matrix, inputs, len(vectors["node"])
            )
            yield block_id, ("vectors", vectors)

        if self._steps and self._steps % STEPS_PER_SAVE == 0:
            self._save()
        self._steps += 1
        messages_rdd = self._each_block(
            send, [self._outgoing, self._vectors], sends=True
        )
        self._advance(
            self._each_block(receive, [self._incoming, messages_rdd, self._vectors])
        )

    def figures(self, compute_metrics: Callable[[Arrays], dict[str, float]]) -> Arrays:
        """Collect each metric from `compute_metrics`, with one value per non-empty block."""
        nonempty_rdd = (
            self._vectors.values().values().filter(lambda vectors: len(vectors["node"]))
        )
        block_metrics = nonempty_rdd.map(compute_metrics).collect()
        while self._superseded:
            self._superseded.pop().unpersist()
        return {
            name: np.array([metrics[name] for metrics in block_metrics])
            for name in set().union(*block_metrics)
        }

    def table(self, vector_name: str) -> DataFrame:
        """Return a materialized DataFrame of each `node` and its value in the named vector."""
        types = {"node": "int64", vector_name: "float64"}
        vectors_rdd = self._vectors.values().values()
        packed_rdd = vectors_rdd.map(
            lambda vectors: [vectors[name].tobytes() for name in types]
        )
        vector_df = self._spark.createDataFrame(
            packed_rdd, f"node binary, {vector_name} binary"
        ).mapInArrow(
            partial(blocks.as_rows, types), f"node bigint, {vector_name} double"
        )
        return materialize(vector_df)

    def close(self) -> None:
        """Release cached data and checkpoints. DataFrames returned by `table` remain valid."""
        for rdd in (*self._superseded, self._vectors, self._outgoing, self._incoming):
            rdd.unpersist()
        release(self._hubs)
        if self._saved:
            self._saved.remove()

    def _block(self, node: str) -> Column:
        return pmod(shiftright(node, _PLACE_BITS), lit(self._n_blocks)).cast("int")

    def _placed(self, entries: DataFrame, has_hubs: bool) -> DataFrame:
        """Assign each entry the `block` that stores it and the `peer` block that needs its term."""

        def assign_blocks(node_column: str, df: DataFrame) -> DataFrame:
            block = self._block(node_column).alias("block")
            peer = self._block("target").alias("peer")
            return df.select(
                block, peer, "target", "source", col("value").cast("double")
            )

        if not has_hubs:
            return assign_blocks("source", entries)
        non_hub_df, hub_df = (
            entries.join(self._hubs, "source", how) for how in ("anti", "semi")
        )
        identity_entry = {"target": col("source"), "value": lit(1.0)}
        relay_df = (
            assign_blocks("source", hub_df)
            .filter("peer != block")
            .withColumns(identity_entry)
            .distinct()
        )
        return union_all(
            [
                assign_blocks("source", non_hub_df),
                assign_blocks("target", hub_df),
                relay_df,
            ]
        )

    def _dealt(self, rows: DataFrame, label: str) -> RDD:
        """Partition by the block ID in the first column, converting other columns to arrays."""
        types = {name: _NUMPY_TYPES[dtype] for name, dtype in rows.dtypes[1:]}
        schema = ", ".join(["block int", *(f"{name} binary" for name in types)])
        chunks_rdd = rows.mapInArrow(blocks.packed, schema).rdd.map(
            lambda row: (row[0], row.asDict())
        )

        def unpack_partition(
            block_id: int, records: Iterable[tuple]
        ) -> Iterator[tuple]:
            yield block_id, (
                label,
                blocks.unpack_block(types, [chunk for _, chunk in records]),
            )

        return chunks_rdd.partitionBy(self._n_blocks).mapPartitionsWithIndex(
            unpack_partition, True
        )

    def _each_block(
        self,
        func: Callable[[int, dict], Any],
        inputs: Sequence[RDD],
        sends: bool = False,
    ) -> RDD:
        """Call `func` with each block ID and its data keyed by label. Inputs are co-partitioned,
        so their union needs no shuffle; the output is shuffled only if `sends` is true.
        """
        combined_rdd = reduce(RDD.union, inputs).partitionBy(self._n_blocks)
        return combined_rdd.mapPartitionsWithIndex(
            lambda block_id, records: func(
                block_id, dict(labelled for _, labelled in records)
            ),
            preservesPartitioning=not sends,
        ).partitionBy(self._n_blocks)

    def _advance(self, vectors_rdd: RDD) -> None:
        self._superseded.append(self._vectors)
        self._vectors = _persist_rdd(vectors_rdd)

    def _save(self) -> None:
        """Checkpoint vectors to truncate lineage and limit recomputation after executor loss."""
        previous_checkpoint, self._saved = self._saved, create_scratch_folder(
            self._spark, "vectors"
        )
        path = f"{self._saved.uri}/blocks"
        self._vectors.saveAsPickleFile(path, batchSize=1)
        self._advance(
            self._spark.sparkContext.pickleFile(path).partitionBy(self._n_blocks)
        )
        if previous_checkpoint:
            previous_checkpoint.remove()


def _persist_rdd(rdd: RDD) -> RDD:
    return rdd.persist(StorageLevel.MEMORY_AND_DISK)
