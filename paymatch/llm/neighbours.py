"""Approximate nearest neighbours with balanced posting lists.

Vectors are clustered into lists of similar length; one that lies near the border of clusters
is kept in several.  A query walks a graph of the cluster centres, kept in memory, to the
lists whose centres are hardly farther than the nearest, and is compared with their vectors.
Outliers and small groups may have a centre of their own; then the nearest lists that hold
enough vectors together count as the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from paymatch.llm.storage import stored

#: Vectors that the centres are fitted on at most, and the most lists.
SAMPLE_ROWS, MAX_LISTS = 20_000, 256
#: Vectors for each list, as long as there are few enough lists.
LIST_SIZE = 512
#: A vector also joins lists whose centre is farther than its nearest by this share at most.
BORDER, COPIES = 0.02, 4
#: A query opens lists whose centre is farther by this share at most than the nearest ones that hold enough.
REACH = 0.25
#: The nearest centres that a walk goes on from at least.
BEAM = 16
#: Vectors and queries that one task compares at a time.
VECTOR_BLOCK, QUERY_BLOCK = 1024, 4096


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(np.square(a).sum(1)[:, None] + np.square(b).sum(1) - 2 * a @ b.T, 0)


def balanced_centres(sample: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``k`` clusters; full clusters repel vectors, so that sizes stay alike."""
    rng = np.random.default_rng(11)
    centres = sample[rng.choice(len(sample), k, replace=False)].copy()
    burden = np.zeros(k)
    step = 0.05 * _squares(sample[:1000], centres).mean()
    for _ in range(rounds):
        nearest = (_squares(sample, centres) + burden).argmin(1)
        sizes = np.bincount(nearest, minlength=k)
        burden += step * np.clip(sizes * k / len(sample) - 1, -1, 2)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


class CentreGraph:
    """Cluster centres, each linked with its nearest ones and a few far ones.

    ``widths`` are the mean distances of the sample's vectors from their centres.
    """

    def __init__(self, centres: np.ndarray, sample: np.ndarray, links: int = 16):
        self.centres = centres
        far = _squares(sample, centres)
        nearest = far.argmin(1)
        self.widths = (np.bincount(nearest, np.sqrt(far.min(1)), len(centres))
                       / np.maximum(1, np.bincount(nearest, minlength=len(centres))))
        near = np.argsort(_squares(centres, centres), 1, kind="stable")[:, 1:links + 1]
        far = np.random.default_rng(5).integers(0, len(centres), (len(centres), 4))
        follow = (np.arange(len(centres)) + 1) % len(centres)  # a ring: every centre can be reached
        self.links = np.hstack([near, far, follow[:, None]])

    def within(self, vector: np.ndarray, reach: float, held: np.ndarray, least: int) -> np.ndarray:
        """Centres hardly farther than the nearest ones, found by walking the graph.

        The nearest ones are as many as it takes to hold ``least`` vectors, of which each list
        has ``held``; the others are at most ``1 + reach`` times as far as the last of them.  A
        vector close to a centre counts as far from it as that list's vectors are on average.
        """
        distances = np.full(len(self.centres), np.inf)
        fresh = np.array([0])
        walked = np.zeros(len(self.centres), bool)
        while len(fresh):
            walked[fresh] = True
            seen = np.unique(np.append(self.links[fresh], fresh))
            seen = seen[np.isinf(distances[seen])]
            distances[seen] = np.sqrt(np.square(self.centres[seen] - vector).sum(1))
            nearest = distances.argmin()
            if held[nearest] >= least:
                enough = max(distances[nearest], self.widths[nearest])
            else:
                order = np.argsort(distances, kind="stable")
                last = np.searchsorted(held[order].cumsum(), least)
                enough = max(np.append(distances[order], np.inf)[last], self.widths[order[:last + 1]].max())
            limit = enough * (1 + reach) + 1e-12
            # Some farther centres are walked too: the way to the nearest may lead over them.
            beam = np.sort(distances)[:BEAM][-1]
            fresh = np.flatnonzero(~walked & (distances <= max(limit, beam)) & np.isfinite(distances))
        return np.flatnonzero(distances <= limit)


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector takes part: of full length, finite throughout and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) == dimensions) & finite
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of a block for each query, with exact distances."""
    x, q = (np.array(side["vector"].tolist(), np.float64) for side in (vectors, queries))
    ids = vectors["vec_id"].to_numpy()
    found = []
    for query_id, query, rough in zip(queries["query_id"], q, _squares(q, x), strict=True):
        rough[ids == query_id] = np.inf
        limit = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
        near = np.flatnonzero((rough <= limit + 1e-9 * (1 + limit)) & (rough < np.inf))
        exact = np.sqrt(np.square(x[near] - query).sum(1))
        order = np.lexsort([ids[near], exact])[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][order], "score": exact[order]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, sample_rows: int = SAMPLE_ROWS,
                       reach: float = REACH) -> DataFrame:
    """The ``k`` nearest ``vectors`` of every query, by Euclidean distance.

    Both tables have vec_id and embedding.  Gives query_id, rank (from 1), vec_id and score (the
    distance in double precision), ties by vec_id.  A vector is never its own neighbour: rows
    with the query's vec_id are passed over, and rows that repeat a vec_id count once.  Vectors
    that are null, zero, of another length than most of the sample or hold null or non-finite
    numbers take no part.  A query gets fewer than ``k`` only if there are no more vectors.
    The centres come from ``sample_rows`` vectors at most; every vector is in a list.
    """
    def rows(table: DataFrame) -> DataFrame:
        return table.where("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))

    lengths = rows(vectors).groupBy(F.size("vector").alias("n")).count().where("n > 0")
    common = lengths.orderBy(F.desc("count"), "n").first()
    out = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], out)
    good = rows(vectors).where(usable(F.col("vector"), common["n"]))
    total = good.count()
    share = min(1.0, sample_rows / max(1, total))
    chosen = good.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(np.ceil(share * 1_000_000)))
    sample = np.array([r["vector"] for r in chosen.orderBy("vec_id").limit(2 * sample_rows).collect()], np.float64)
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], out)
    n_lists = int(np.clip(total // LIST_SIZE, 1, min(MAX_LISTS, len(sample))))
    graph = CentreGraph(balanced_centres(sample, n_lists), sample)
    sent = vectors.sparkSession.sparkContext.broadcast(graph)

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            far = np.sqrt(_squares(np.array(batch["vector"].tolist(), np.float64), sent.value.centres))
            near = np.argsort(far, 1, kind="stable")[:, :COPIES]
            limit = far.min(1, keepdims=True) * (1 + BORDER)
            keep = np.take_along_axis(far, near, 1) <= limit
            keep[:, 0] = True
            row, place = np.nonzero(keep)
            yield batch.iloc[row].assign(list=near[row, place])

    def open_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lists = [sent.value.within(np.asarray(v, np.float64), reach, held, k + 1) for v in batch["vector"]]
            yield batch.iloc[np.repeat(np.arange(len(batch)), [len(x) for x in lists])].assign(list=np.concatenate(lists))

    kind = "vec_id long, vector array<double>, list int"
    postings = stored(good.select("vec_id", F.col("vector").cast("array<double>")).mapInPandas(post, kind)
                      .withColumn("vector", F.col("vector").cast("array<float>" if _single(vectors) else "array<double>")),
                      "posting-lists")
    asked = rows(queries).where(usable(F.col("vector"), common["n"])).dropDuplicates(["vec_id"])
    sizes = {r["list"]: r["count"] for r in postings.groupBy("list").count().collect()}  # MAX_LISTS rows
    once = postings.groupBy("vec_id").agg(F.min("list").alias("list")).groupBy("list").count().collect()
    held = np.zeros(len(graph.centres), np.int64)  # vectors, each in one of its lists
    for r in once:
        held[r["list"]] = r["count"]
    blocks = F.array(*(F.lit(-(-sizes.get(i, 0) // VECTOR_BLOCK)) for i in range(len(graph.centres))))
    query_blocks = -(-asked.count() // QUERY_BLOCK)
    n_blocks = F.get(blocks, F.col("list"))
    left = (postings.withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks))
            .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(max(0, query_blocks - 1))))))
    right = (asked.select("vec_id", F.col("vector").cast("array<double>")).mapInPandas(open_lists, kind)
             .withColumnRenamed("vec_id", "query_id").where(n_blocks > 0)
             .withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(max(1, query_blocks))).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), (n_blocks - 1).cast("long")))))
    key = ["list", "block", "query_block"]

    def compare(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _nearest(own.drop_duplicates("vec_id"), asking, k)

    found = left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _single(vectors: DataFrame) -> bool:
    return vectors.schema["embedding"].dataType.simpleString() == "array<float>"
