"""Exact centroid clustering that skips most distances by geometry.

Each vector keeps an upper bound of the distance to its own centroid and a lower bound of
that to any other. When centroids move, the lower bound loosens by how much nearer a moved
centroid can have come to any point of the cluster's sphere. That is a question in the
plane through the sphere's centre and the centroid's old and new place, and mostly far less
than the distance moved. Only where the bounds overlap are distances computed, in whole
numbers. So every round gives the same as comparing all vectors with all centroids.

Vectors are packed into blocks and written once, in buckets by block. What is known of
them is a small table in the same buckets, written anew each round, so the two meet
without a shuffle. Only sums per centroid reach the driver.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.session import scratch_path

SCALE = 1024
LARGEST = 2**27  # components beyond it count as it, so that squared distances fit in 64 bits
BLOCK = 1024
BUCKET_VECTORS = 262_144
MOST_BUCKETS = 100_000  # Spark's own limit
MARGIN = 1e-3
_BOUNDS = "block long, own binary, upper binary, lower binary, moved binary, n binary, reach binary"


def whole_numbers(vector: Column) -> Column:
    """Each component times 1024, rounded down."""
    return F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))


def _squares(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def loosening(centres: np.ndarray, moved: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to a point within `reach` of the cluster's old centre.

    Take a centroid that moved by d, and m halfway between its places. A point whose direction from m makes an angle w with the move
    gained at most d cos w. Seen from m, the sphere covers a cone; the smallest angle in it gives the bound.
    """
    k = len(centres)
    out = np.zeros(k)
    for j in range(k):
        step = moved[j] - centres[j]
        length = np.sqrt(step @ step)
        if length:
            view = centres - (centres[j] + moved[j]) / 2
            far = np.sqrt(np.einsum("ij,ij->i", view, view))
            outside = far > reach
            safe = np.where(outside, far, 1.0)
            angle = np.arccos(np.clip(view @ step / (safe * length), -1, 1)) - np.arcsin(np.clip(reach / safe, 0, 1))
            gain = np.where(outside, np.maximum(0, np.cos(np.clip(angle, 0, np.pi))), 1.0) * length
            gain[j] = 0
            out = np.maximum(out, gain)
    return out


def _assign(vectors: np.ndarray, centroids: np.ndarray, own: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
    """Put right, in place, the nearest centroid of every vector whose bounds leave it open."""
    # The margin covers rounding in the bounds; ties always count as open.
    open_ = np.flatnonzero(upper + MARGIN >= lower)
    if len(open_):
        exact = np.sqrt(_squares(vectors[open_], centroids[own[open_]]))
        upper[open_] = exact
        open_ = open_[exact + MARGIN >= lower[open_]]
    if len(open_):
        squares = np.stack([_squares(vectors[open_], c) for c in centroids], 1)
        nearest = squares.argmin(1)
        own[open_] = nearest
        rows = np.arange(len(open_))
        upper[open_] = np.sqrt(squares[rows, nearest])
        if len(centroids) > 1:
            squares[rows, nearest] = np.iinfo(np.int64).max
            lower[open_] = np.sqrt(squares.min(1))


def cluster(table: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, seed: int = 3, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256 of every vector with exactly `size` components.

    Vectors with a null, infinite or undefined component are left out. Distances are squared and computed on `whole_numbers`. The first
    centroids are the k vectors whose hashed ids come first (repeated ids in order of their components); fewer vectors give fewer
    centroids. Each round gives every vector its nearest centroid, the smaller number on ties, and then moves each centroid to the
    mean of its vectors, rounded down. A centroid without vectors stays.
    """
    spark = table.sparkSession
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    kept = table.where((F.size(vector) == size) & sound).select(F.col(vec_id).alias("_id"), whole_numbers(F.col(vector)).alias("_v"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r[0] for r in kept.orderBy(order, "_v").limit(k).select("_v").collect()], np.int64).reshape(-1, size)
    buckets = int(min(MOST_BUCKETS, 1 + kept.count() // BUCKET_VECTORS))
    tables: list[str] = []

    def saved(frame: DataFrame) -> DataFrame:
        name, path = f"clustering_{uuid.uuid4().hex}", scratch_path(spark, "clustering")
        # Parquet's default codec is slow on values as large as a block.
        frame.write.bucketBy(buckets, "block").option("path", path).option("compression", "zstd").saveAsTable(name)
        tables.append(name)
        return spark.table(name)

    def pack(batches):
        n = 0
        for batch in batches:
            values = np.ascontiguousarray(batch.column(1).flatten().to_numpy(), "<i4").reshape(-1, size)
            for at in range(0, len(values), BLOCK):
                # Rows of one task share its number, so a block keeps its number when a task runs again.
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(2)[0].as_py() << 33 | n]),
                     pa.array([batch.column(0)[at : at + BLOCK].to_pylist()], pa.list_(batch.schema.field(0).type)),
                     pa.array([values[at : at + BLOCK].tobytes()], pa.binary())], ["block", "ids", "vectors"])
                n += 1

    kind = table.schema[vec_id].dataType.simpleString()
    packed = kept.withColumn("_part", F.spark_partition_id().cast("long")).mapInArrow(pack, f"block long, ids array<{kind}>, vectors binary")
    vectors = saved(packed.repartition(buckets, "block"))

    def unpack(data: pa.Scalar) -> np.ndarray:
        return np.frombuffer(data.as_py(), "<i4").reshape(-1, size).astype(np.int64)

    def assign(centroids: np.ndarray, drift: np.ndarray, looser: np.ndarray):
        """A step that updates the bounds after the centroids moved, and sums the vectors that change their centroid."""
        def step(batches):
            for batch in batches:
                rows = []
                for block, data, *known in zip(*(batch.column(c) for c in ("block", "vectors", "own", "upper", "lower")), strict=True):
                    values = unpack(data)
                    if known[0].is_valid:
                        own, upper, lower = (np.frombuffer(c.as_py(), t).copy() for c, t in zip(known, ("<i4", "<f4", "<f4"), strict=True))
                        upper, lower = upper.astype(float), lower.astype(float)
                        before = own.copy()
                        upper += drift[own]
                        lower -= looser[own]
                    else:
                        own, before = np.zeros(len(values), np.int32), None
                        upper, lower = np.full(len(values), np.inf), np.full(len(values), -np.inf)
                    _assign(values, centroids, own, upper, lower)
                    moved, n, reach = np.zeros((len(centroids), size), np.int64), np.zeros(len(centroids), np.int64), np.zeros(len(centroids))
                    changed = np.arange(len(own)) if before is None else np.flatnonzero(own != before)
                    np.add.at(moved, own[changed], values[changed])
                    np.add.at(n, own[changed], 1)
                    if before is not None:
                        np.subtract.at(moved, before[changed], values[changed])
                        np.subtract.at(n, before[changed], 1)
                    np.maximum.at(reach, own, upper)
                    # Rounded away from each other to 32 bits, the bounds stay bounds.
                    upper, lower = (upper * (1 + 1e-7)).astype("<f4"), (lower - np.abs(lower) * 1e-7).astype("<f4")
                    rows.append((block.as_py(), *(a.tobytes() for a in (own, upper, lower, moved, n, reach))))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), *[pa.binary()] * 6), strict=True)],
                                                 ["block", "own", "upper", "lower", "moved", "n", "reach"])
        return step

    def totals(batches):
        """One list of whole numbers per task: sums, counts, and each cluster's reach rounded up."""
        kinds, found = ("<i8", "<i8", "<f8"), None
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(3)), strict=True):
                moved, n, reach = (np.frombuffer(c.as_py(), t) for c, t in zip(row, kinds, strict=True))
                found = (moved, n, reach) if found is None else (found[0] + moved, found[1] + n, np.maximum(found[2], reach))
        if found:
            numbers = np.concatenate([found[0], found[1], np.ceil(found[2]).astype(np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array([numbers.tolist()])], ["numbers"])

    state = None
    drift = looser = np.zeros(len(centroids))
    sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
    for turn in range(rounds + 1):
        if not len(centroids):
            break
        known = vectors.withColumns({c: F.lit(None).cast("binary") for c in ("own", "upper", "lower")}) if state is None else (
            vectors.join(state.select("block", "own", "upper", "lower").hint("shuffle_hash"), "block"))
        state = saved(known.select("block", "vectors", "own", "upper", "lower").mapInArrow(assign(centroids, drift, looser), _BOUNDS))
        if turn == rounds:
            break
        entries = state.select("moved", "n", "reach").mapInArrow(totals, "numbers array<long>").select(F.posexplode("numbers").alias("at", "n"))
        found = {r["at"]: r for r in entries.groupBy("at").agg(F.sum("n").alias("total"), F.max("n").alias("most")).collect()}
        change = np.array([found[i]["total"] for i in range(sums.size + len(counts))])
        sums += change[: sums.size].reshape(sums.shape)
        counts += change[sums.size :]
        reach = np.array([found[i]["most"] for i in range(len(change), len(found))], float)
        moved = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        drift = np.sqrt(_squares(moved, centroids))
        looser = loosening(centroids.astype(float), moved.astype(float), reach)
        centroids = moved

    def measure(batches):
        for batch in batches:
            for ids, data, own in zip(*(batch.column(i) for i in range(3)), strict=True):
                values, nearest = unpack(data), np.frombuffer(own.as_py(), "<i4")
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(nearest), pa.array(_squares(values, centroids[nearest]))], [vec_id, "cluster", "distance"])

    placed = scratch_path(spark, "clusters")
    final = vectors.join(state.select("block", "own").hint("shuffle_hash"), "block") if state is not None else vectors.withColumn("own", F.lit(b""))
    schema = f"`{vec_id}` {kind}, cluster int, distance long"
    final.select("ids", "vectors", "own").mapInArrow(measure, schema).write.parquet(placed)
    for name in tables:
        spark.sql(f"DROP TABLE {name}")
    found = spark.read.schema(schema).parquet(placed)
    inertia = {r["cluster"]: r["n"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(i, n, sum(inertia.values()), digests[i]) for i, n in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(vec_id, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
