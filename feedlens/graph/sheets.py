"""NumPy kernels for :mod:`feedlens.graph.betweenness`, applied per vertex ``block`` and pivot batch (``lane``).

A ``sheet`` is an encoded sparse matrix with one row per pivot in the batch and one column per ``slot``, the index of
a vertex within its block. A *tile* holds the edges from one block to another.
"""

import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

PIVOTS_PER_LANE = 32

BLOCK_MATRIX_SCHEMA = "block int, lane int, sheet binary"
TILE_SCHEMA = (
    "block int, target int, senders array<int>, slots array<int>, links array<int>"
)
SHARE_SCHEMA = f"{BLOCK_MATRIX_SCHEMA}, slot array<int>, share array<double>"

# Pickle this module by value so that the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tile(key: tuple, links: pa.Table) -> pa.Table:
    """Build a tile: destination ``slots``, the edge count per slot (``links``), and ``senders`` sorted by destination."""
    links = links.sort_by([("receiver", "ascending"), ("sender", "ascending")])
    slots, counts = np.unique(links["receiver"].to_numpy(), return_counts=True)
    arrays = {
        "senders": links["sender"].to_numpy(),
        "slots": slots,
        "links": counts.astype(np.int32),
    }
    return pa.table(
        {"block": [key[0]], "target": [key[1]]}
        | {name: [values] for name, values in arrays.items()}
    )


def start(key: tuple, pivots: pa.Table) -> pa.Table:
    """Initialize the path counts with one path from each pivot to itself."""
    path_counts = np.eye(PIVOTS_PER_LANE)[:, pivots["row"].to_numpy()]
    return _encode_matrices(key[1], [(key[0], pivots["slot"].to_numpy(), path_counts)])


def send(width: int, key: tuple, held: pa.Table, tiles: pa.Table) -> pa.Table:
    """Propagate values along the tiles' edges and return one matrix per target block, summed by destination vertex."""
    values = _sum_matrices(held, width)
    is_active = values.any(axis=0)

    def propagate_tile(tile_index: int) -> tuple:
        senders, slots, edge_counts = (
            tiles[name][tile_index].values.to_numpy()
            for name in ("senders", "slots", "links")
        )
        active_edges = np.flatnonzero(is_active[senders])
        senders, receivers = (
            senders[active_edges].astype(np.intp),
            np.repeat(slots, edge_counts)[active_edges],
        )
        is_first = np.diff(receivers, prepend=-1) != 0
        columns = np.cumsum(is_first) - 1
        return (
            tiles["target"][tile_index],
            receivers[is_first],
            (np.bincount(columns, row[senders]) for row in values),
        )

    return _encode_matrices(
        key[1], map(propagate_tile, range(len(tiles) if len(held) else 0))
    )


def reach(width: int, key: tuple, received: pa.Table, known: pa.Table) -> pa.Table:
    """Return the next BFS frontier: path counts for the vertices that each pivot has not yet visited."""
    path_counts = _sum_matrices(received, width)
    for row, slots, _ in _decode_rows(known):
        path_counts[row][slots] = 0
    return _encode_matrices(key[1], [(key[0], np.arange(width), path_counts)])


def gather(width: int, key: tuple, received: pa.Table, level: pa.Table) -> pa.Table:
    """Return a BFS level's per-path coefficients to propagate backwards and each vertex's dependency (``share``)."""
    successor_sums = _sum_matrices(received, width)
    coefficients = np.zeros((PIVOTS_PER_LANE, width))
    dependencies = np.zeros(width)
    for row, slots, path_counts in _decode_rows(level):
        dependency = path_counts * successor_sums[row][slots]
        coefficients[row][slots] = (1 + dependency) / path_counts
        dependencies[slots] += dependency
    encoded = _encode_matrices(key[1], [(key[0], np.arange(width), coefficients)])
    slots = np.flatnonzero(dependencies).astype(np.int32)
    for name, values in {"slot": slots, "share": dependencies[slots]}.items():
        encoded = encoded.append_column(name, pa.array([values])[: len(encoded)])
    return encoded


def _sum_matrices(matrices: pa.Table, width: int) -> np.ndarray:
    total = np.zeros((PIVOTS_PER_LANE, width))
    for row, slots, values in _decode_rows(matrices):
        np.add.at(total[row], slots, values)
    return total


def _encode_matrices(batch_id: pa.Scalar, matrices: Iterable[tuple]) -> pa.Table:
    """Encode each ``(block, slots, rows)`` matrix as a table row, skipping all-zero matrices."""
    records = (
        {"block": block, "lane": batch_id, "sheet": _encode_sparse_matrix(slots, rows)}
        for block, slots, rows in matrices
    )
    schema = pa.schema({"block": pa.int32(), "lane": pa.int32(), "sheet": pa.binary()})
    return pa.Table.from_pylist(
        [record for record in records if record["sheet"]], schema
    )


def _encode_sparse_matrix(
    slots: np.ndarray, rows: Iterable[np.ndarray]
) -> bytes | None:
    """Serialize a matrix to compressed Arrow IPC as delta-encoded slots, a cell bitmask and the non-zero values."""
    masks, nonzero_values = zip(
        *((np.packbits(mask := row != 0), row[np.flatnonzero(mask)]) for row in rows)
    )
    values = np.concatenate(nonzero_values, dtype=np.float64)
    if not len(values):
        return None
    # Path counts are usually small integers, so downcast when it is lossless.
    if values.max() < 2**16 and np.array_equal(
        downcast := values.astype(np.uint16), values
    ):
        values = downcast
    arrays = {
        "steps": np.diff(slots, prepend=0).astype(np.int32),
        "masks": np.concatenate(masks),
        "values": values,
    }
    record = pa.table(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, record.schema, options=options) as writer:
        writer.write_table(record)
    return sink.getvalue().to_pybytes()


def _decode_rows(matrices: pa.Table) -> Iterable[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the row index, non-zero slots and values for every row of each encoded matrix."""
    for matrix in matrices["sheet"]:
        record = pa.ipc.open_stream(matrix.as_buffer()).read_next_batch()
        slot_deltas, masks, values = (
            column.values.to_numpy() for column in record.columns
        )
        slots = np.cumsum(slot_deltas)
        values = values.astype(np.float64, copy=False)
        for row, mask in enumerate(masks.reshape(PIVOTS_PER_LANE, -1)):
            nonzero_slots = slots[np.flatnonzero(np.unpackbits(mask).view(bool))]
            yield row, nonzero_slots, values[: len(nonzero_slots)]
            values = values[len(nonzero_slots) :]
