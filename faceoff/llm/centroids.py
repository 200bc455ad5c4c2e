"""K-Means on vectors of integers, exact to the last digit, with zone maps.

Vectors are ordered along a Hilbert curve through all their dimensions and stored in
blocks of neighbours, each with the least and the greatest value per dimension.  In every
step these bounds show which centroids can be nearest to any vector of a block; only they
are compared with its vectors.  A block with one candidate needs no comparison at all.
How many candidates remain depends on how strongly the vectors are clustered.

All sums are sums of integers, so the result does not depend on the order of work.
Ties go to the centroid with the smaller number; a centroid without vectors stays.

Defined cases: only vectors of the asked length without null, NaN and infinite components
take part.  Repeated rows count each.  Rows without an id are clustered, but start as
centroids only where others are too few.  With fewer vectors than centroids there are fewer centroids; an
empty table gives an empty result.  Components beyond 2^26 after scaling raise an error,
as squared distances would not fit into 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.sources.tables import run_folder, write_and_reload

BLOCK = 512
CURVE_BITS = 2
LARGEST = 1 << 26
EXACT_IN_DOUBLE = 1 << 22  # products of vectors with smaller components are exact in floating point


def whole_vectors(rows: DataFrame, length: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (floor of ``scale`` times each component) of the rows with a complete vector."""
    vector = F.transform(vector_col, lambda x: x.cast("double"))
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    level = lambda x: F.when(F.abs(x * scale) < LARGEST, F.floor(x * scale)).otherwise(F.raise_error("a component is too large to cluster"))
    return (rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .where((F.size("vector") == length) & usable)
            .select("id", F.transform("vector", lambda x: level(x).cast("int")).alias("vector")))


def hilbert_keys(levels: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``levels`` (integers below 2^bits) on the Hilbert curve, as rows of bytes.

    Follows J. Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = levels.T.astype(np.uint8)
    for bit in range(bits - 1, 0, -1):
        low = np.uint8((1 << bit) - 1)
        for axis in axes:
            high = (axis >> bit & 1).astype(bool)
            change = np.where(high, low, (axes[0] ^ axis) & low)
            axis ^= np.where(high, 0, change).astype(np.uint8)
            axes[0] ^= change
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(axes.shape[1], np.uint8)
    for bit in range(bits - 1, 0, -1):
        turn ^= (axes[-1] >> bit & 1) * np.uint8((1 << bit) - 1)
    axes ^= turn
    return np.packbits(np.concatenate([axes >> bit & 1 for bit in range(bits - 1, -1, -1)]).T, axis=1)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _with_keys(means: np.ndarray, spreads: np.ndarray):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                levels = np.floor((_matrix(batch.column("vector")) - means) / spreads) + (1 << CURVE_BITS - 1)
                keys = hilbert_keys(np.clip(levels, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([k.tobytes() for k in keys], pa.binary())],
                                                 names=["id", "vector", "key"])
    return add


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of neighbours with the bounds of each dimension."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            vectors = _matrix(part.column("vector"))
            yield pa.RecordBatch.from_pydict({
                "ids": [part.column("id").to_pylist()], "vectors": [vectors.astype("<i4").tobytes()],
                "low": [vectors.min(axis=0).tolist()], "high": [vectors.max(axis=0).tolist()]}, BLOCKS_SCHEMA)


BLOCKS_SCHEMA = pa.schema([("ids", pa.list_(pa.int64())), ("vectors", pa.binary()),
                           ("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64()))])
BLOCKS = "ids array<long>, vectors binary, low array<long>, high array<long>"


def zone_map(vectors: DataFrame, length: int, folder: str) -> DataFrame:
    """The vectors in blocks along the Hilbert curve."""
    component = [F.get("vector", F.lit(i)) for i in range(length)]
    spread = vectors.agg(F.array(*map(F.avg, component)), F.array(*map(F.stddev_pop, component))).first()
    means, spreads = (np.array([x or 0 for x in values], float) for values in spread)
    keyed = write_and_reload(vectors.mapInArrow(_with_keys(means, np.maximum(spreads, 1e-9)), "id long, vector array<int>, key binary"),
                             f"{folder}/keyed")
    return write_and_reload(keyed.repartitionByRange("key", "id").sortWithinPartitions("key", "id").select("id", "vector")
                            .mapInArrow(_pack, BLOCKS), f"{folder}/blocks")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that may be nearest to some vector between ``low`` and ``high``, the one nearest to the middle among them.

    For a fixed pair of centroids the difference of the squared distances is linear in the vector,
    so its least value over the box is known exactly.
    """
    near = np.argmin(((2 * centroids - low - high) ** 2).sum(axis=1))
    norms = (centroids ** 2).sum(axis=1)
    slope = 2 * (centroids - centroids[near])
    return np.flatnonzero(norms - norms[near] - np.maximum(slope * low, slope * high).sum(axis=1) <= 0)


def nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance."""
    chosen = candidates(low, high, centroids)
    if len(chosen) > 1:
        small = max(-low.min(), high.max(), np.abs(centroids).max()) < EXACT_IN_DOUBLE
        kind = np.float64 if small else np.int64
        some = centroids[chosen].astype(kind)
        cluster = chosen[np.argmin((some ** 2).sum(axis=1) - 2 * (vectors.astype(kind) @ some.T), axis=1)]
    else:
        cluster = np.full(len(vectors), chosen[0])
    return cluster, ((vectors - centroids[cluster]) ** 2).sum(axis=1)


def _blocks(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, clusters and distances of every block."""
    for batch in batches:
        for ids, data, low, high in zip(*batch.columns):
            vectors = np.frombuffer(data.as_py(), "<i4").reshape(len(ids.values), -1).astype(np.int64)
            yield ids.values, vectors, *nearest(vectors, *(np.array(x.as_py()) for x in (low, high)), centroids)


def _sums(centroids: np.ndarray):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for _, vectors, cluster, _ in _blocks(batches, centroids):
            count += np.bincount(cluster, minlength=len(centroids))
            np.add.at(total, cluster, vectors)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "n": count[used], "total": total[used].tolist()},
                                         pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))]))
    return add_up


def _assignments(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _blocks(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                                             names=["id", "cluster", "distance"])
    return assign


def cluster_vectors(rows: DataFrame, length: int, clusters: int, rounds: int, scale: int = 256, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per complete vector: its id, ``cluster``, squared ``distance`` and final ``centroid``.

    The vectors with the smallest SHA-256 of "seed:id" are the starting centroids.
    """
    folder = run_folder(rows.sparkSession, "centroids")
    vectors = whole_vectors(rows, length, scale, id_col, vector_col)
    blocks = zone_map(vectors, length, folder)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in start], np.int64).reshape(-1, length)
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sums(centroids), "cluster int, n long, total array<long>")
        found = sums.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(length)]).alias("total"))
        for cluster, n, total in found.collect():  # one row per centroid
            centroids[cluster] = [value // n for value in total]
    final = rows.sparkSession.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    assigned = write_and_reload(blocks.mapInArrow(_assignments(centroids), "id long, cluster int, distance long"), f"{folder}/assigned")
    return assigned.join(F.broadcast(final), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "centroid")
