"""Find benchmark passages in documents, also where single words were replaced.

Spaced seeds: each mask keeps five of up to nine neighbouring words and ignores the others.
Seeds that a document shares with a benchmark item say how the two may lie side by side;
the words are then compared along that line.

Both sides' seeds are computed in tasks and joined.  A bit filter of the benchmark's seeds, of
bounded size, first leaves out the documents' other seeds; it never leaves out a shared one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from paymatch.llm.storage import stored
from paymatch.llm.words import windows, word_hashes

#: Together they meet any 14 words of which up to 3, and any 20 of which up to 5, were replaced.
MASKS = ((0, 1, 2, 4, 6), (0, 3, 5, 6, 7), (0, 1, 5, 6, 8))
#: A passage counts as leaked from so many equal words on, with three of four words equal.
MIN_WORDS, MISS_COST = 10, 3
#: Bits of the filter for each seed, and the powers of two that its size lies between.
FILTER_BITS, LEAST_POWER, MOST_POWER = 1000, 20, 28
#: Rows of one key that are joined in one task.
FREQUENT = 1000


def _seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of all masks and the places of their first words."""
    found = [windows(words, mask) ^ np.uint64(rank) for rank, mask in enumerate(MASKS)]
    return np.concatenate(found), np.concatenate([np.arange(len(s), dtype=np.int32) for s in found])


def _passage(words: np.ndarray, own: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """First word, length and equal words of the best passage that an item's words (``own``) share on one line."""
    start, end = max(0, shift), min(len(words), shift + len(own))
    equal = words[start:end] == own[start - shift:end - shift]
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISS_COST))])
    # The longest stretch that pays for its misses: from the first place that stood as low.
    least = np.minimum.accumulate(total)
    begins = np.searchsorted(-least, -total)
    last = int((np.arange(len(total)) - begins).argmax())
    same = begins[last] + np.flatnonzero(equal[begins[last]:last])
    return (start + int(same[0]), int(same[-1] - same[0]) + 1, len(same)) if len(same) >= MIN_WORDS else None


def _items(benchmark: DataFrame) -> DataFrame:
    """Distinct benchmark items (item, item_id, item_words) that are long enough to be found."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([w.tobytes() for w in word_hashes(batch.column(1))], pa.binary())
            rows = pa.RecordBatch.from_arrays([batch.column(0), words], ["item_id", "item_words"])
            yield rows.filter(pa.array([len(w.as_py()) >= 8 * MIN_WORDS for w in words], pa.bool_()))

    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    items = rows.mapInArrow(hashed, "item_id long, item_words binary").distinct()
    return stored(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "item_words"), "benchmark-items")


def _postings(items: DataFrame) -> DataFrame:
    """Every seed of every item, with its place."""
    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, words in zip(batch.column(0), batch.column(1), strict=True):
                seeds, places = _seeds(np.frombuffer(words.as_py(), np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds.view(np.int64)), pa.array(np.full(len(seeds), item.as_py(), np.int64)), pa.array(places)],
                    ["seed", "item", "item_place"])

    return items.select("item", "item_words").mapInArrow(give, "seed long, item long, item_place int")


def _filter(items: DataFrame, postings: DataFrame) -> tuple[int, np.ndarray]:
    """The power of two of the filter's size, and its bits: two for each seed."""
    words = items.agg(F.sum(F.octet_length("item_words") / 8)).first()[0] or 0
    power = min(max(int(words * len(MASKS) * FILTER_BITS).bit_length(), LEAST_POWER), MOST_POWER)
    bit = F.explode(F.array(F.shiftrightunsigned("seed", 64 - power), F.col("seed").bitwiseAND(F.lit((1 << power) - 1))))
    rows = (postings.select(bit.alias("bit")).groupBy(F.shiftright("bit", 3).cast("int").alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1, cast(bit & 7 as int))")).alias("bits")).toArrow())
    bits = np.zeros(1 << (power - 3), np.uint8)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return power, bits


def _candidates(docs: DataFrame, power: int, bits: np.ndarray) -> DataFrame:
    """Rows of ``docs`` (id, text) that may share seeds, with their words and those seeds."""
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def maybe(at: np.ndarray) -> np.ndarray:
            return (sent.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0

        for batch in batches:
            rows, texts, shared = [], [], []
            for row, words in enumerate(word_hashes(batch.column(1))):
                seeds, places = _seeds(words)
                at = np.flatnonzero(maybe(seeds >> np.uint64(64 - power)))
                at = at[maybe(seeds[at] & np.uint64((1 << power) - 1))]
                if len(at):
                    rows.append(row)
                    texts.append(words.tobytes())
                    shared.append((seeds[at].view(np.int64), places[at]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(texts, pa.binary()),
                 pa.array([s for s, _ in shared], pa.list_(pa.int64())), pa.array([p for _, p in shared], pa.list_(pa.int32()))],
                ["id", "words", "seeds", "places"])

    found = docs.mapInArrow(search, f"id {docs.schema['id'].dataType.simpleString()}, words binary, seeds array<long>, places array<int>")
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "benchmark-candidates")


def _spread_join(many: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``; rows of ``many`` that share a frequent key are spread over tasks by ``row``."""
    salts = F.ceil(F.col("count") / FREQUENT).alias("salts")
    frequent = F.broadcast(many.groupBy(key).count().where(F.col("count") > FREQUENT).select(key, salts))
    n = F.coalesce("salts", F.lit(1).cast("long"))
    many = many.join(frequent, key, "left").withColumn("salt", F.pmod(F.xxhash64("row"), n)).drop("salts")
    few = few.join(frequent, key, "left").withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), n - 1))).drop("salts")
    return many.join(few, [key, "salt"]).drop("salt")


def _leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each row of ``docs`` (id, text) and item found in it the longest passage, the first of equal ones."""
    items = _items(benchmark)
    postings = _postings(items)
    candidates = _candidates(docs, *_filter(items, postings))
    seeds = candidates.select("row", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "row", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
    lines = (_spread_join(seeds, postings, "seed").groupBy("row", "item")
             .agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts")))
    pairs = _spread_join(lines, items, "item").join(candidates.select("row", "id", "words"), "row")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, best = [], []
            for row, (words, own, shifts) in enumerate(zip(*batch.columns[3:], strict=True)):
                words, own = (np.frombuffer(w.as_py(), np.uint64) for w in (words, own))
                if passages := [p for shift in shifts.as_py() if (p := _passage(words, own, shift))]:
                    rows.append(row)
                    best.append(min(passages, key=lambda p: (-p[2], p[0], p[1])))
            taken = [c.take(pa.array(rows, pa.int64())) for c in batch.columns[:3]]
            places = zip(*best, strict=True) if best else [()] * 3
            yield pa.RecordBatch.from_arrays([*taken, *(pa.array(p, pa.int64()) for p in places)],
                                             ["row", "id", "item_id", "first_word", "n_words", "n_equal"])

    kind = docs.schema["id"].dataType.simpleString()
    passages = pairs.select("row", "id", "item_id", "words", "item_words", "shifts").mapInArrow(
        compare, f"row long, id {kind}, item_id long, first_word long, n_words long, n_equal long")
    # Several items may have one item_id.
    best = F.min_by(F.struct("id", "first_word", "n_words", "n_equal"), F.struct(-F.col("n_equal"), "first_word", "n_words"))
    return passages.groupBy("row", "item_id").agg(best.alias("best")).select("item_id", "best.*")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document (doc_id, text) and benchmark item (item_id, text) it holds.

    Words are compared without regard to A-Z case and white space.  A leak is a passage with at
    least ten equal words in place, where no more than one word of four differs; ``first_word``
    and ``n_words`` say where in the document the longest one lies.  Null and empty texts on
    either side, and items under ten words, are never found.  Repeated documents are reported
    once for each row; other columns are ignored.
    """
    found = _leaks(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), benchmark)
    return found.select(F.col("id").alias("doc_id"), "item_id", "first_word", "n_words", "n_equal")


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that :func:`find_leaks` reports; all columns stay."""
    digest, key = F.unhex(F.md5(F.col("text").cast("binary"))), "__text_digest"
    leaked = _leaks(docs.select(digest.alias("id"), "text"), benchmark).select(F.col("id").alias(key)).distinct()
    return docs.withColumn(key, digest).join(leaked, key, "left_anti").select(docs.columns)
