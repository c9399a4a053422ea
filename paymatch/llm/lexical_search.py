"""The best documents for each of many short texts, by weighted terms.

A document is cut down to the terms that any item asks for.  Tasks arrange some thousand
such vectors at a time as a prefix tree: terms in order of falling frequency, so documents
that share their common terms share a path.  Every node knows, over all documents below it,
the largest frequency of each term and the smallest length factor.  They bound what any of
these documents can score, so an item's search goes depth first, best branches first, and
leaves out branches that cannot reach the best documents found so far.  The bound is never
too low: the result is that of scoring every document.

With N documents that have terms, L terms in all of them, n in this one, df documents that
hold a term and tf of it in this one, a document scores the sum over the item's terms of
``w * (10**9 * tf // (1000 * tf + 20 * m))``, where ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``
and ``m = 50 + 50 * n * N // L``.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from paymatch.llm.storage import stored

#: Terms (with repeats) of items that are searched for together.
BLOCK_TERMS = 200_000
#: Cells of the table of term frequencies behind one tree, and documents in a leaf.
CELLS, LEAF = 12_000_000, 48
#: Letters, digits and all that is not ASCII make terms; only A-Z are lower-cased.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
VECTORS = "doc_id long, n long, terms array<int>, counts array<int>"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order; null and texts without letters or digits have none."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _vectors(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Of every document with terms: their number, and how often it holds each known one."""
    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                terms = terms_of(text.as_py())
                if terms:
                    held = Counter(known[t] for t in terms if t in known)
                    rows.append((doc_id, len(terms), list(held), list(held.values())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [()] * 4,
                                                [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())], strict=True)],
                ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(restrict, VECTORS)


def _holders(vectors: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """N, L and the documents that hold each of the ``terms`` known terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms + 2, np.int64)
        for batch in batches:
            held[:terms] += np.bincount(batch.column(1).flatten().to_numpy(), minlength=terms)
            held[terms:] += batch.num_rows, sum(batch.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(range(terms + 2), pa.int32()), pa.array(held)], ["term", "n"])

    rows = vectors.select("n", "terms").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n")).toPandas()
    held = np.zeros(terms + 2, np.int64)
    held[rows.iloc[:, 0]] = rows.iloc[:, 1]
    return int(held[-2]), int(held[-1]), held[:-2]


class TermTree:
    """A prefix tree over documents, whose terms are numbered by falling frequency.

    ``rows``: (doc_id, m, terms, counts).  Documents lie in the order of the tree, so a node is
    a range of them; ``children[node]`` are places of nodes, none for a leaf.
    """

    def __init__(self, rows: list[tuple], terms: int):
        paths = [np.sort(np.asarray(r[2], ">i4")) for r in rows]
        order = sorted(range(len(rows)), key=lambda i: paths[i].tobytes())
        self.paths = [paths[i] for i in order]
        self.doc_ids = [rows[i][0] for i in order]
        self.m = np.array([rows[i][1] for i in order], np.int64)
        self.counts = np.zeros((len(rows), terms), np.int32)
        for place, i in enumerate(order):
            self.counts[place, rows[i][2]] = rows[i][3]
        self.ranges, self.children = [], []
        self._grow(0, len(rows))
        self.most = np.array([self.counts[a:b].max(axis=0) for a, b in self.ranges])
        self.least_m = np.array([self.m[a:b].min() for a, b in self.ranges])

    def _grow(self, start: int, end: int) -> None:
        waiting = [(start, end, 0, None)]
        while waiting:
            start, end, depth, parent = waiting.pop()
            cuts = [start, end]
            while end - start > LEAF and len(self.paths[end - 1]) > depth and len(cuts) == 2:
                # Documents that end here come first; the others branch by their next term.
                following = np.array([p[depth] if len(p) > depth else -1 for p in self.paths[start:end]])
                cuts = [start, *(np.flatnonzero(np.diff(following)) + start + 1).tolist(), end]
                depth += 1
            node = len(self.ranges)
            self.ranges.append((start, end))
            self.children.append([])
            if parent is not None:
                self.children[parent].append(node)
            if len(cuts) > 2:
                waiting += [(a, b, depth, node) for a, b in zip(cuts, cuts[1:], strict=False)]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple], k: int) -> None:
        """Put documents into ``best``, a heap of up to ``k`` (score, -doc_id) with the worst first."""
        def scores(counts: np.ndarray, m: np.ndarray) -> np.ndarray:
            tf = counts[:, terms].astype(np.int64)
            return (1_000_000_000 * tf // (1000 * tf + 20 * m[:, None])) @ weights

        bounds = scores(self.most, self.least_m)
        path = [0]
        while path:
            node = path.pop()
            if bounds[node] <= 0 or len(best) == k and bounds[node] < best[0][0]:
                continue
            if self.children[node]:
                path += sorted(self.children[node], key=bounds.__getitem__)  # the best is taken first
                continue
            start, end = self.ranges[node]
            found = scores(self.counts[start:end], self.m[start:end])
            least = max(1, best[0][0]) if len(best) == k else 1
            for place in np.flatnonzero(found >= least).tolist():
                entry = (int(found[place]), -self.doc_ids[start + place])
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)


def _rank_block(docs: DataFrame, items: dict, k: int) -> DataFrame:
    """The best documents of every partition for each item."""
    names = sorted({t for terms in items.values() for t in terms})
    vectors = stored(_vectors(docs, {t: i for i, t in enumerate(names)}), "term-vectors")
    n_docs, all_terms, df = _holders(vectors, len(names))
    place = np.empty(len(names), np.int64)
    place[np.argsort(-df, kind="stable")] = np.arange(len(names))  # the most frequent term is number 0
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for t, d in zip(names, df, strict=True)}
    number = dict(zip(names, place.tolist(), strict=True))
    asked = [(item, np.array([number[t] for t in terms], np.int64), np.array([weight[t] for t in terms], np.int64))
             for item, terms in items.items() if terms]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in asked]
        waiting = []

        def look():
            tree = TermTree(waiting, len(names))
            for (_, terms, weights), held in zip(asked, best, strict=True):
                tree.search(terms, weights, held, k)
            waiting.clear()

        for batch in batches:
            for doc_id, n, terms, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                waiting.append((doc_id, 50 + 50 * n * n_docs // all_terms, place[terms], counts))
                if len(waiting) * len(names) >= CELLS:
                    look()
        if waiting:
            look()
        found = [(item, -doc_id, score) for (item, _, _), held in zip(asked, best, strict=True) for score, doc_id in held]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else [()] * 3)],
                                         ["item_id", "doc_id", "score"])

    held = vectors.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    return held.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each item (item_id, text), best first.

    Gives item_id, rank (from 1), doc_id and score; equal scores by ascending doc_id, only
    scores above 0.  Items without terms, or whose terms no document holds, have no rows.  Rows
    that repeat an item_id are one item with the terms of all of them; an item without an id is
    left out, and so is a document without an id, though its terms are counted.  Documents that
    repeat a doc_id are ranked one by one.  Other columns are ignored.  Items are searched for
    in blocks of bounded size, each against all documents.
    """
    items = items.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("long"), "text")
    length = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = 1 + length // (4 * BLOCK_TERMS), None
    for number in range(blocks):
        block: dict[int, set[bytes]] = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect():
            block.setdefault(item_id, set()).update(terms_of(text))
        part = _rank_block(docs, block, k)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
