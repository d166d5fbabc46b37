"""Per-block operations for sparse matrix-vector multiplication."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

Arrays = dict[str, np.ndarray]

_PACKED_ROWS = 500_000


def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group numeric rows into chunks by `block`, serializing each column to bytes."""
    buffered_batches, n_rows = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        if (n_rows := n_rows + batch.num_rows) >= _PACKED_ROWS:
            yield _pack_record_batch(pa.Table.from_batches(buffered_batches))
            buffered_batches, n_rows = [], 0
    if n_rows:
        yield _pack_record_batch(pa.Table.from_batches(buffered_batches))


def unpack_block(
    types: Mapping[str, str], chunks: Sequence[Mapping[str, bytes]]
) -> Arrays:
    """Deserialize a block's `packed` chunks into one array per column."""
    return {
        name: np.frombuffer(b"".join(chunk[name] for chunk in chunks), dtype)
        for name, dtype in types.items()
    }


def as_rows(
    types: Mapping[str, str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deserialize binary chunks into batches of numeric rows; the inverse of `packed`."""
    for batch in batches:
        yield pa.record_batch(unpack_block(types, batch.to_pylist()))


def build_outgoing_matrix(
    block_id: int, node_ids: np.ndarray, entries: Arrays
) -> Arrays:
    """Build the matrix mapping a block's vector to one partial sum per remote block and target."""
    remote_indices = np.flatnonzero(entries["peer"] != block_id)
    remote_indices = remote_indices[
        np.lexsort((entries["target"][remote_indices], entries["peer"][remote_indices]))
    ]
    peer = entries["peer"][remote_indices]
    target = entries["target"][remote_indices]
    is_row_start = np.ones(len(remote_indices), bool)
    is_row_start[1:] = (peer[1:] != peer[:-1]) | (target[1:] != target[:-1])
    peers, offsets = np.unique(peer[is_row_start], return_index=True)
    return {
        "rows": np.cumsum(is_row_start, dtype="int32") - 1,
        "columns": _places(node_ids, entries["source"][remote_indices]),
        "values": entries["value"][remote_indices],
        "targets": target[is_row_start],
        "peers": peers,
        "starts": offsets,
    }


def build_incoming_matrix(
    block_id: int,
    node_ids: np.ndarray,
    entries: Arrays,
    received_ids: Sequence[np.ndarray],
) -> Arrays:
    """Build the matrix mapping a block's vector, with received values appended, to its product.

    `received_ids` holds the node ID of each received value. A value is a partial sum if its node
    is local to the block, and a hub's value otherwise.
    """
    is_local = entries["peer"] == block_id
    input_ids = np.concatenate([node_ids, *received_ids])
    sum_indices = len(node_ids) + np.flatnonzero(
        np.isin(input_ids[len(node_ids) :], node_ids)
    ).astype("int32")
    return {
        "rows": _places(
            node_ids,
            np.concatenate([entries["target"][is_local], input_ids[sum_indices]]),
        ),
        "columns": np.concatenate(
            [_places(input_ids, entries["source"][is_local]), sum_indices]
        ),
        "values": np.concatenate(
            [entries["value"][is_local], np.ones(len(sum_indices))]
        ),
    }


def multiply_matrix_vector(
    matrix: Arrays, vector: np.ndarray, min_length: int = 0
) -> np.ndarray:
    """Return the matrix-vector product, zero-padded to at least `min_length` elements."""
    terms = matrix["values"] * vector[matrix["columns"]]
    return np.bincount(matrix["rows"], terms, min_length).astype("float64", copy=False)


def split_by_target_block(
    matrix: Arrays, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Split `values`, one per row of a `build_outgoing_matrix` result, by target block."""
    return zip(matrix["peers"].tolist(), np.split(values, matrix["starts"][1:]))


def _pack_record_batch(table: pa.Table) -> pa.RecordBatch:
    table = table.sort_by("block")
    block_ids, offsets = np.unique(table["block"].to_numpy(), return_index=True)
    columns = {
        name: [
            chunk.tobytes() for chunk in np.split(table[name].to_numpy(), offsets[1:])
        ]
        for name in table.drop_columns("block").column_names
    }
    return pa.record_batch({"block": block_ids, **columns})


def _places(node_ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each lookup ID in `node_ids`."""
    unique_ids, first_indices = np.unique(node_ids, return_index=True)
    return first_indices[np.searchsorted(unique_ids, lookup_ids)].astype("int32")
