"""Approximate nearest neighbours by an adaptive scan over dimensions.

Vectors are dealt into lists around centroids. A query probes the nearest
lists: as many as held 97 % of the neighbours of sampled vectors, which is few
for clustered vectors and most lists for random ones. Within a list, vectors are rotated and stored in blocks of dimensions;
after each block a hypothesis test compares the distance so far with the
query's current k-th best and abandons candidates that are almost surely
farther. Survivors are measured on their original vectors in double
precision.

Vectors that are null, zero, of another length than most, or that hold null
or non-finite components take no part. Equal distances go to the smaller id.
Of equal vectors only the k + 1 smallest ids can be among anybody's k
nearest, so the others are left out of the lists, and equal queries are
searched once; large lists are split into parts that are searched apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors that the centroids are fitted on, at most about this many.
FIT_ROWS = 8_192
#: Vectors of a list, about, until there are MOST_LISTS; and of a part of a list.
LIST_ROWS, MOST_LISTS, PART_ROWS = 500, 1_024, 20_000
#: Share of the sample's neighbours that the probed lists must hold, and sampled vectors that it is measured on.
HELD, MEASURED = 0.97, 200
#: Dimensions of a block, and the strictness of the test: larger abandons fewer candidates.
BLOCK, STRICTNESS = 16, 2.1


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding array<double>) of the vectors that take part."""
    typed = vectors.select(vectors["vec_id"].cast("bigint").alias("vec_id"), vectors["embedding"].cast("array<double>").alias("embedding"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = typed.where(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    sizes = sound.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return sound.where(F.size("embedding") == (sizes["size"] if sizes else 0))


def _centroids(rows: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    rng = np.random.default_rng(5)
    centres = rows[rng.choice(len(rows), lists, replace=False)]
    for _ in range(rounds):
        home = np.argmin((centres**2).sum(1) - 2 * rows @ centres.T, axis=1)
        counts = np.bincount(home, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


class Index:
    """A rotation, centroids, and the sample whose nearest vectors open each search."""

    def __init__(self, sample: np.ndarray, ids: np.ndarray, lists: int):
        size = sample.shape[1]
        self.rotation = np.linalg.qr(np.random.default_rng(3).standard_normal((size, size)))[0]
        self.sample, self.ids = sample, ids
        self.centres = _centroids(sample, min(lists, len(sample)))
        self.probes = self._enough_probes(sample)

    def _enough_probes(self, sample: np.ndarray, k: int = 10) -> int:
        home, found = self.ranked(sample, 1)[:, 0], []
        for row, lists in zip(sample[:MEASURED], self.ranked(sample[:MEASURED], len(self.centres))):
            near = np.argsort(((sample - row) ** 2).sum(axis=1), kind="stable")[1 : k + 1]
            found += np.argsort(lists)[home[near]].tolist()
        return int(np.quantile(found, HELD, method="higher")) + 1 if found else 1

    def ranked(self, rows: np.ndarray, n: int) -> np.ndarray:
        """The n nearest lists of each row, nearest first."""
        return np.argsort((self.centres**2).sum(1) - 2 * rows @ self.centres.T, axis=1, kind="stable")[:, :n]

    def opening(self, row: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest sampled vectors: (ids, distances), nearest first."""
        distances = np.sqrt(((self.sample - row) ** 2).sum(axis=1))
        best = np.lexsort((self.ids, distances))[:k]
        return self.ids[best], distances[best]


def scan(query: np.ndarray, turned: np.ndarray, blocks: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, bound: float):
    """The k nearest of a list: (ids, distances), nearest first.

    `turned` is the rotated query, `blocks` the rotated vectors, a row for
    each dimension; `rows` the original vectors.
    """
    size, alive = len(turned), np.arange(len(ids))
    so_far, rounding = np.zeros(len(ids)), 1e-9 * (bound if np.isfinite(bound) else 0) + 1e-12 * float(query @ query)
    for first in range(0, size, BLOCK):
        last = min(first + BLOCK, size)
        part = blocks[first:last] if len(alive) == len(ids) else blocks[first:last, alive]
        so_far = so_far + ((part - turned[first:last, None]) ** 2).sum(axis=0)
        # The share of a distance that falls into `last` random dimensions varies by about 1/sqrt(last).
        limit = bound if last == size else bound * last / size * (1 + STRICTNESS / np.sqrt(last)) ** 2
        kept = so_far <= limit + rounding
        alive, so_far = alive[kept], so_far[kept]
    exact = np.sqrt(((rows[alive] - query) ** 2).sum(axis=1))
    best = np.lexsort((ids[alive], exact))[:k]
    return ids[alive][best], exact[best]


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other vectors of each query.

    `vectors` has vec_id and embedding; `is_query`, a condition on vec_id,
    selects the queries. Score is the Euclidean distance.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    stored = rows.withColumn("_n", F.row_number().over(same)).where(f"_n <= {k + 1}").drop("_n")
    count = rows.count()
    queries = rows.where(is_query)
    if not count:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")

    def matrix(column) -> np.ndarray:
        return column.flatten().to_numpy().reshape(len(column), -1)

    sample = stored.sample(min(1.0, FIT_ROWS / count), 9).toArrow()
    if not len(sample):
        sample = stored.limit(1).toArrow()
    index = Index(matrix(sample["embedding"].combine_chunks()), sample["vec_id"].to_numpy(), max(1, min(count // LIST_ROWS, MOST_LISTS)))
    shared = spark.sparkContext.broadcast(index)

    def deal(batches):
        for batch in batches:
            lists = shared.value.ranked(matrix(batch["embedding"]), 1)[:, 0] if len(batch) else []
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.int32()), *batch.columns], ["list", "vec_id", "embedding"])

    dealt = stored.mapInArrow(deal, "list int, vec_id bigint, embedding array<double>")
    parts = {r["list"]: -(-r["count"] // PART_ROWS) for r in dealt.groupBy("list").count().collect()}  # a row for each list
    parts_of = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])

    def probe(batches):
        for batch in batches:
            if not len(batch):
                continue
            points = matrix(batch["embedding"])
            lists = shared.value.ranked(points, shared.value.probes)
            at = np.repeat(np.arange(len(points)), lists.shape[1])
            openings = [shared.value.opening(p, k + 1)[1] for p in points]
            bounds = np.array([x[k] ** 2 if len(x) > k else np.inf for x in openings])
            pairs = [(i, l, p) for i, l in zip(at.tolist(), lists.ravel().tolist()) for p in range(parts.get(l, 0))]
            at = np.array([p[0] for p in pairs], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[1] for p in pairs], pa.int32()), pa.array([p[2] for p in pairs], pa.int32()),
                 batch["vec_id"].take(pa.array(at)), batch["embedding"].take(pa.array(at)), pa.array(bounds[at])],
                ["list", "part", "query_id", "embedding", "bound"],
            )

    asked = queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "embedding")
    probes = asked.mapInArrow(probe, "list int, part int, query_id bigint, embedding array<double>, bound double")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts_of[F.col("list")]).cast("int"))

    def open_search(batches):
        for batch in batches:
            for name, point in zip(batch["vec_id"].to_pylist(), matrix(batch["embedding"]) if len(batch) else []):
                near, far = shared.value.opening(point, k + 1)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), name)), pa.array(near), pa.array(far)], ["asked", "vec_id", "score"])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            points, ids = matrix(left["embedding"].combine_chunks()), left["vec_id"].to_numpy()
            blocks = np.ascontiguousarray((points @ shared.value.rotation).T)
            asking = matrix(right["embedding"].combine_chunks())
            for q, turned, name, bound in zip(asking, asking @ shared.value.rotation, right["query_id"].to_numpy(), right["bound"].to_numpy()):
                near, far = scan(q, turned, blocks, points, ids, k + 1, bound)
                found.append((np.full(len(near), name), near, far))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("asked", "vec_id", "score"), columns)))

    found = dealt.groupBy("list", "part").cogroup(probes.groupBy("list", "part")).applyInArrow(
        search, "asked bigint, vec_id bigint, score double"
    )
    closest = lambda who: Window.partitionBy(who).orderBy("score", "vec_id")
    found = found.unionByName(asked.mapInArrow(open_search, "asked bigint, vec_id bigint, score double"))
    best = found.dropDuplicates(["asked", "vec_id"]).withColumn("_n", F.row_number().over(closest("asked"))).where(f"_n <= {k + 1}").drop("_n")
    twins = queries.select(F.col("vec_id").alias("query_id"), "embedding").join(asked.select(F.col("vec_id").alias("asked"), "embedding"), "embedding")
    others = twins.select("query_id", "asked").join(best, "asked").where("query_id != vec_id")
    return others.withColumn("rank", F.row_number().over(closest("query_id"))).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all embeddings."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
