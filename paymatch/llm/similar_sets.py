"""Groups of near-duplicate documents by an exact Jaccard join of their word shingles.

Documents with the same shingles form a class; classes are compared through tokens:

1. Each class gives the rarest of its shingles, as many as two classes of the asked
   similarity must have three of in common.  Only shingles that two classes share are kept;
   those that the same classes share count together.
2. Along each shared shingle every class is offered one: that which shares most of its tokens,
   as an original does with its copies.  Classes that meet along enough shingles are compared.
   What is found to be similar forms groups, so large families of copies need no comparison of
   all pairs.
3. Classes along tokens that very many groups share are compared block by block.
4. For all other tokens a token-group matrix holds the union of tokens of each group.  It
   bounds how much a class can have in common with any member of a foreign group; only groups
   that pass are opened, and the class is compared with those members that pass the same bound.

No pair of the asked similarity is missed: it shares three tokens, so it is in one group after
step 2, shares a crowded token and is compared in step 3, or shares three others and is
compared in step 4.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from paymatch.llm.storage import discard, stored
from paymatch.llm.words import shingles, word_hashes
from paymatch.operators.graph import component_labels

#: Words in a shingle, and the least similarity in percent.
WORDS, PERCENT = 5, 75
#: Tokens that similar sets are made to share; sets of fewer than three must be equal.
SHARED = 3
#: Tasks that the partners of one class are spread over.
SPREAD = 64
#: Tokens that more groups than this share are crowded; classes in one block of comparisons.
CROWDED, BLOCK = 30, 512
#: Shingles counted together when looking for frequent ones, and frequent ones remembered.
COUNTED, FREQUENT, MAX_FREQUENT = 4_000_000, 16, 1_000_000
#: Bits that mark the documents whose texts are asked for, and how many of them one row holds.
BITS, BITS_IN_ROW = 1 << 26, 1 << 15


def _set_key(own: np.ndarray) -> int | None:
    """A 64-bit name for a set of shingles; none for the empty set."""
    if not len(own):
        return None
    return int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)


def _classes(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with the size and name of each set."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(w, WORDS) for w in word_hashes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_key(s) for s in sets], pa.int64())], ["doc_id", "text", "n_shingles", "set_key"])

    return docs.mapInArrow(name, "doc_id long, text string, n_shingles long, set_key long")


def _may_be_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without nearly all those whose doc_id is not in ``ids``.

    A bitmap of hashed ids, of the same size for any number of them, tells the others before
    their texts have to be moved.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(BITS))
    marks = (ids.select(bit.alias("_bit")).groupBy(F.floor(F.col("_bit") / BITS_IN_ROW).alias("_row"))
             .agg(F.bitmap_construct_agg(F.col("_bit") % BITS_IN_ROW).alias("_marks")))
    at = F.col("_bit") % BITS_IN_ROW
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    return (docs.withColumn("_bit", bit).withColumn("_row", F.floor(F.col("_bit") / BITS_IN_ROW))
            .join(F.broadcast(marks), "_row").where(F.getbit(byte, (at % 8).cast("int")) == 1).select(docs.columns))


def _texts(docs: DataFrame, classes: DataFrame, asked: DataFrame) -> DataFrame:
    """One text (set_key, text) of each class that ``asked`` (set_key) names.

    It is that of the class's smallest doc_id.  Only where a document is there more than once do
    texts have to be moved to keep one.
    """
    chosen = stored(classes.join(asked.distinct(), "set_key")
                    .groupBy("set_key", "doc_id").agg(F.count(F.lit(1)).alias("copies"))
                    .groupBy("set_key").agg(F.min(F.struct("doc_id", "copies")).alias("first"))
                    .select("set_key", F.col("first.doc_id").alias("first_id"), "first.copies"), "compared-classes")
    few = _may_be_among(docs, chosen.select(F.col("first_id").alias("doc_id")))
    texts = (_classes(few).join(chosen, "set_key").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
             .select("set_key", "text"))
    if not chosen.where("copies > 1").isEmpty():
        texts = texts.dropDuplicates(["set_key"])
    return stored(texts, "compared-texts")


def _texts_of_pairs(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts that it takes to compare ``pairs`` (a, b) of classes."""
    return _texts(docs, classes, pairs.select(F.explode(F.array("a", "b")).alias("set_key")))


def _frequent(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles with their counts, sorted.

    All documents are counted, but a task reports only shingles that it meets twice: for
    the frequent ones that is enough.  The counts only decide which tokens are compared
    first, never whether a pair is found.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def report():
            found, counts = np.unique(np.concatenate(waiting), return_counts=True)
            twice = counts > 1
            return pa.RecordBatch.from_arrays([pa.array(found[twice].view(np.int64)), pa.array(counts[twice])], ["token", "n"])

        for batch in batches:
            for words in word_hashes(batch.column(1)):
                waiting.append(shingles(words, WORDS))
                size += len(waiting[-1])
                if size > COUNTED:
                    yield report()
                    waiting, size = [], 0
        if waiting:
            yield report()

    rows = (docs.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "token").limit(MAX_FREQUENT).toPandas())
    tokens, counts = rows["token"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)
    order = np.argsort(tokens)
    return tokens[order], counts[order]


def prefix(own: np.ndarray, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rarest shingles of a set: enough to share three with every similar set."""
    size = len(own) + (-len(own) * PERCENT // 100) + SHARED
    if size >= len(own) or not len(tokens):
        return own[:size]
    at = np.minimum(np.searchsorted(tokens, own), len(tokens) - 1)
    frequency = np.where(tokens[at] == own, counts[at], 0)
    return own[np.lexsort([own, frequency])[:size]]


def _shared_tokens(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """Tokens (token, set_key, n) that more than one class gives."""
    schema = "token long, set_key long, n int"
    names = ["token", "set_key", "n"]

    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = set()
        for batch in batches:
            tokens, keys, sizes = [np.zeros(0, np.uint64)], [], []
            for words in word_hashes(batch.column(1)):
                own = shingles(words, WORDS)
                key = _set_key(own)
                if len(own) < SHARED or key in given:
                    continue
                given.add(key)
                tokens.append(prefix(own, *frequent.value))
                keys.append(key)
                sizes.append(len(own))
            lengths = [len(t) for t in tokens[1:]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.repeat(np.array(keys, np.int64), lengths)),
                 pa.array(np.repeat(np.array(sizes, np.int32), lengths))], names)

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, follows = None, False  # the last row waits for the next batch
        for batch in batches:
            token, key, n = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            if held is not None:
                token, key, n = (np.append(h, x) for h, x in zip(held, (token, key, n), strict=True))
            new = np.append(True, (token[1:] != token[:-1]) | (key[1:] != key[:-1]))
            token, key, n = token[new], key[new], n[new]
            if not len(token):
                continue
            same = token[1:] == token[:-1]
            keep = np.append(follows, same) | np.append(same, False)
            held, follows = (token[-1:], key[-1:], n[-1:]), bool(keep[-1])
            yield pa.RecordBatch.from_arrays([pa.array(x[:-1][keep[:-1]]) for x in (token, key, n)], names)
        if held is not None and follows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names)

    given = docs.mapInArrow(give, schema)
    return given.repartition("token").sortWithinPartitions("token", "set_key").mapInArrow(share, schema)


def _merged(shared: DataFrame) -> DataFrame:
    """``shared`` with one token, of their number as ``weight``, for all that the same classes share.

    Copies of a text share nearly all of their tokens with each other and no one else.  Two sets
    of classes that got the same name by chance would only be compared too often.
    """
    held_by = shared.groupBy("token").agg(F.xxhash64(F.bit_xor(F.xxhash64("set_key")), F.count(F.lit(1))).alias("holders"))
    return (shared.join(held_by, "token").groupBy(F.col("holders").alias("token"), "set_key")
            .agg(F.max("n").alias("n"), F.count(F.lit(1)).alias("weight")))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (a, b) of classes that are similar, checked on their whole texts.

    The text of ``a`` comes once before the texts that it is compared with; those of an ``a``
    with many partners are spread over up to ``SPREAD`` tasks.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for a, b, words in zip(batch.column("a"), batch.column("b"), word_hashes(batch.column("text")), strict=True):
                own = shingles(words, WORDS)
                if not b.is_valid:
                    first = own
                    continue
                common = len(np.intersect1d(first, own, assume_unique=True))
                if 100 * common >= PERCENT * (len(first) + len(own) - common):
                    found.append((a.as_py(), b.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else [(), ()])], ["a", "b"])

    spread = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(SPREAD)))
    members = spread.join(texts.withColumnRenamed("set_key", "b"), "b").select("a", "part", "b", "text")
    firsts = (spread.select("a", "part").distinct().join(texts.withColumnRenamed("set_key", "a"), "a")
              .select("a", "part", F.lit(None).cast("long").alias("b"), "text"))
    rows = members.unionByName(firsts).repartition("a", "part").sortWithinPartitions("a", "part", F.asc_nulls_first("b"))
    return rows.mapInArrow(check, "a long, b long")


def _groups(shared: DataFrame, links: DataFrame) -> DataFrame:
    """``shared`` with the group that links put each class in."""
    labels = component_labels(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return stored(shared.join(labels.withColumnRenamed("node", "set_key"), "set_key", "left")
                  .withColumn("group", F.coalesce("label", "set_key")).drop("label"), "grouped-tokens")


def _crowded(grouped: DataFrame) -> DataFrame:
    """Tokens that many groups share, each with its first class."""
    return (grouped.groupBy("token").agg(F.approx_count_distinct("group").alias("groups"), F.min("set_key").alias("head"))
            .where(F.col("groups") > CROWDED).drop("groups"))


def _links_in_blocks(docs: DataFrame, classes: DataFrame, grouped: DataFrame, crowded: DataFrame) -> DataFrame:
    """Links between different groups among classes that crowded tokens hold together.

    All of them may lie just below or above the asked similarity, so no bound spares the
    comparison; but it needs no row for each pair.  Classes are dealt into blocks, and one task
    compares two blocks.
    """
    held = grouped.join(crowded, "token").select("set_key", "head", "group").distinct()
    texts = _texts(docs, classes, held.select("set_key"))
    families = (component_labels(held.select(F.col("set_key").alias("src"), F.col("head").alias("dst")))
                .withColumnRenamed("node", "set_key").withColumnRenamed("label", "family"))
    blocks = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"), F.col("other")
    rows = (families.join(blocks, "family").join(held.select("set_key", "group").distinct(), "set_key").join(texts, "set_key")
            .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("family", F.least("own", other).alias("i"), F.greatest("own", other).alias("j"), "own", "set_key", "group", "text"))

    def compare(classes: pd.DataFrame) -> pd.DataFrame:
        sets = [shingles(w, WORDS) for w in word_hashes(pa.array(classes["text"], pa.string()))]
        sizes = np.array([len(s) for s in sets])
        tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(tokens, kind="stable")
        tokens, owners = tokens[order], owners[order]
        groups, names, keys = classes["group"].to_numpy().copy(), classes["own"].to_numpy(), classes["set_key"].to_numpy()
        one_block = classes["i"].iat[0] == classes["j"].iat[0]
        links = []
        for row, asked in enumerate(sets):
            low, high = np.searchsorted(tokens, asked), np.searchsorted(tokens, asked, "right")
            common = np.bincount(np.concatenate([owners[a:b] for a, b in zip(low, high, strict=True)]), minlength=len(sets))
            alike = 100 * common >= PERCENT * (sizes + sizes[row] - common)
            for found in np.flatnonzero(alike & (groups != groups[row]) & (one_block | (names != names[row]))):
                if groups[found] != groups[row]:  # one link joins two groups
                    links.append((keys[row], keys[found]))
                    groups[groups == groups[found]] = groups[row]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return rows.groupBy("family", "i", "j").applyInPandas(compare, "a long, b long")


def _alike_in_size(a: str, b: str):
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def _may_be_similar(tokens: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes ``a`` and ``b`` can be similar that have so many tokens in common.

    Tokens are the rarest shingles by one order for all sets.  So what two sets share apart from
    common tokens lies behind the tokens of one of them, and is no more than it has there.
    """
    a, b = a.cast("long"), b.cast("long")
    behind = PERCENT * F.greatest(a, b) + 100 * (1 - SHARED)  # rounded up
    return (100 * tokens + behind) * (100 + PERCENT) >= 100 * PERCENT * (a + b)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Give every document (doc_id, text) its n_shingles and component_id.

    Words are compared without regard to A-Z case and white space.  Two documents are linked if
    the Jaccard similarity of their distinct five-word shingles is at least 0.75; a shorter
    text is a single shingle.  ``component_id`` is the smallest doc_id that links lead to.  A
    null, empty or blank text has no shingle and is linked with nothing.  Rows that repeat a
    doc_id or have none are linked by their own texts and give one row each; a component without
    any doc_id has no component_id.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    classes = stored(_classes(rows).drop("text"), "shingle-classes")
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(rows))  # bounded by MAX_FREQUENT
    single = stored(_shared_tokens(rows, frequent), "shared-tokens")
    shared = stored(_merged(single), "merged-tokens")
    discard(single)

    # An original shares more of its tokens than its edited copies do: it comes first.
    known = shared.groupBy("set_key").agg((F.sum("weight") / F.max("n")).alias("known"))
    first = (shared.join(known, "set_key").groupBy("token")
             .agg(F.max(F.struct("known", "set_key", "n")).alias("first")))
    stars = stored(shared.join(first, "token").where(F.col("set_key") != F.col("first.set_key"))
                   .where(_alike_in_size("n", "first.n"))
                   .groupBy(F.col("first.set_key").alias("a"), F.col("set_key").alias("b"))
                   .agg(F.sum("weight").alias("tokens"), F.max("n").alias("n"), F.max("first.n").alias("first_n"))
                   .where(_may_be_similar(F.col("tokens"), F.col("n"), F.col("first_n"))).select("a", "b"), "compared-pairs")
    texts = _texts_of_pairs(rows, classes, stars)
    links = stored(_similar(stars, texts), "similar-pairs")
    discard(texts)

    grouped = _groups(shared, links)
    discard(shared)
    crowded = stored(_crowded(grouped), "crowded-tokens")
    if not crowded.isEmpty():
        links = links.unionByName(stored(_links_in_blocks(rows, classes, grouped, crowded), "similar-pairs"))
        grouped = grouped.join(crowded, "token", "left_anti")
    matrix = grouped.groupBy("token", "group").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    foreign = F.col("group") != F.col("own_group")
    opened = (grouped.withColumnRenamed("group", "own_group").join(matrix, "token").where(foreign)
              .where((100 * F.col("most") >= PERCENT * F.col("n")) & (100 * F.col("n") >= PERCENT * F.col("least")))
              .groupBy("set_key", "group").agg(F.sum("weight").alias("tokens"), F.max("n").alias("n"),
                                               F.min("least").alias("least"), F.max("most").alias("most"))
              # The bound is weakest for members of the least or the greatest size that can be similar.
              .where((F.col("tokens") >= SHARED)
                     & (_may_be_similar(F.col("tokens"), F.col("n"), F.greatest("least", F.floor(F.col("n") * PERCENT / 100)))
                        | _may_be_similar(F.col("tokens"), F.col("n"), F.least("most", F.ceil(F.col("n") * 100 / PERCENT)))))
              .select("set_key", "group"))
    asking = opened.join(grouped.drop("group", "weight"), "set_key").select(F.col("set_key").alias("q"), "group", "token", F.col("n").alias("q_n"))
    rest = (asking.join(grouped, ["token", "group"]).where(_alike_in_size("n", "q_n"))
            .groupBy("q", "set_key").agg(F.sum("weight").alias("tokens"), F.max("n").alias("n"), F.max("q_n").alias("q_n"))
            .where((F.col("tokens") >= SHARED) & _may_be_similar(F.col("tokens"), F.col("n"), F.col("q_n")))
            .select(F.least("q", "set_key").alias("a"), F.greatest("q", "set_key").alias("b")).distinct()
            .join(stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"))
    # Stored first, so that Spark knows how few they are before it moves texts.
    rest = stored(rest, "compared-pairs")
    texts = _texts_of_pairs(rows, classes, rest)
    links = links.unionByName(_similar(rest, texts))

    labels = component_labels(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    discard(texts, stars)  # the labels are stored: only the classes are read from here on
    named = (classes.join(labels.withColumnRenamed("node", "set_key"), "set_key", "left")
             .withColumn("label", F.coalesce("label", "set_key")))
    least = named.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
