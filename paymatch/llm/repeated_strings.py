"""Long byte strings that stand somewhere earlier in the corpus, found by induced sorting.

A suffix array would bring equal strings together, but a corpus has too many suffixes to move.
Induced sorting needs only *starred* ones: suffixes smaller than both their neighbours.  The
strings between stars are named, and starred anew, so that each recursion leaves about a third;
after three, one byte in thirty carries a suffix.  Whether a suffix is starred depends only on the
bytes around it, so equal strings hold their stars at equal places.  Every string of the asked
length is therefore induced from the first star inside it:

1. The tuple of a starred suffix names the strings that it stands for: a prefix that all of them
   share (``prefix``), everything that they cover (``cover``), and where they begin.
2. Spark's external sort brings equal prefixes together.  Most occur once and are dropped.
3. Equal covers repeat whole; all but the earliest go.
4. Where covers differ after an equal prefix, their common part may still be long enough.  These
   few tuples are taken apart, first into ``PART`` strings each and then, where those still
   differ, into single ones, which are compared in the same way.

Names are 64-bit hashes instead of ranks: they order strings consistently, which is all that
grouping needs, and no task has to know the names of another.  Repeats within a task are
settled before anything is shuffled, and a frequent string is combined by aggregation.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from paymatch.llm.storage import discard, stored
from paymatch.llm.words import mixed

#: Recursions, and the share of a string that the prefix of its tuple fills at least.
LEVELS, PREFIX_SHARE = 3, 0.6
#: Bytes looked at together, and tuples compared within a task before it hands them on.
BLOCK = 1 << 20
#: Strings in a part of a tuple.
PART = 5
#: A place is a start in a text below a few bits that tell texts of the same doc_id apart.
START_BITS = 40
NO_ID = -(1 << 63)
_BASE = 0x9E3779B97F4A7C15
_SIGNS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
#: ``star`` is where the shared prefix begins, counted from the first string.
TUPLES = "prefix long, cover long, doc long, place long, strings int, star int"
_NAMES = ["prefix", "cover", "doc", "place", "strings", "star"]


@functools.lru_cache(4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < n:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), 1 << 64))])
    return powers[:n]


def namer(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that names the strings from ``starts`` up to ``ends``; equal strings get equal names."""
    size = 1 << int(len(data) + 1).bit_length()
    up, down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SIGNS[data] * up[:len(data)], out=sums[1:])
    return lambda starts, ends: mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _starred(names: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starred places in a row of names, and the bytes (from, up to) that decide about each."""
    changes = np.flatnonzero(np.append(True, names[1:] != names[:-1])[:len(names)])
    runs = names[changes]
    found = np.flatnonzero((runs[:-2] > runs[1:-1]) & (runs[1:-1] < runs[2:])) + 1
    at = changes[found]
    return at, low[at - 1], high[changes[found + 1]]


def tuples_of(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Tuples for all strings of ``length`` bytes that begin at ``starts`` (ascending).

    Gives for each tuple the names of its prefix and cover, its first start, its number of
    strings, which begin one after the other, and where its prefix begins after the first.
    """
    name, least = namer(data), int(length * PREFIX_SHARE)
    places, names = np.arange(len(data)), data
    low, high, levels = places, places + 1, []
    for _ in range(LEVELS):
        if len(names) < 3:
            break
        at, low, high = _starred(names, low, high)
        places = places[at]
        levels.append((low, np.maximum(high, low + least)))
        names, low, high = name(places[:-1], places[1:]), low[:-1], high[1:]
    found = []
    for low, end in reversed(levels):
        star = np.searchsorted(low, starts)
        inside = star < len(low)
        inside[inside] = end[star[inside]] <= starts[inside] + length
        found.append((starts[inside], low[star[inside]], end[star[inside]]))
        starts = starts[~inside]
    found.append((starts, starts, starts + length))  # no star inside: the string stands for itself
    begin, low, end = (np.concatenate(x) for x in zip(*found, strict=True))
    new = np.append(True, (begin[1:] != begin[:-1] + 1) | (low[1:] != low[:-1]) | (end[1:] != end[:-1]))[:len(begin)]
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(begin)))
    return name(low[first], end[first]), name(begin[first], begin[first] + count - 1 + length), begin[first], count, low[first] - begin[first]


def _earliest(prefix: np.ndarray, cover: np.ndarray, doc: np.ndarray, place: np.ndarray, count: np.ndarray,
              star: np.ndarray) -> pa.RecordBatch:
    """Of tuples with equal names the earliest as it is, and the others as runs of repeated strings without names."""
    order = np.lexsort([place, doc, cover, prefix])
    prefix, cover, doc, place, count, star = (x[order] for x in (prefix, cover, doc, place, count, star))
    again = np.append(False, (prefix[1:] == prefix[:-1]) & (cover[1:] == cover[:-1]))[:len(prefix)]
    runs = np.lexsort([place[again], doc[again]])
    run_doc, run_place, run_count = (x[again][runs] for x in (doc, place, count))
    new = np.flatnonzero(np.append(True, (run_doc[1:] != run_doc[:-1]) | (run_place[1:] != run_place[:-1] + run_count[:-1]))[:len(runs)])
    run_count = np.add.reduceat(run_count, new) if len(new) else run_count
    nothing = pa.nulls(len(new), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays([pa.array(x[~again].view(np.int64)), nothing]) for x in (prefix, cover)]
        + [pa.array(np.concatenate([a[~again], b[new]])) for a, b in ((doc, run_doc), (place, run_place))]
        + [pa.array(np.concatenate([a[~again], b]).astype(np.int32)) for a, b in ((count, run_count), (star, 0 * run_count))], _NAMES)


def _blocks(rows: Iterator[tuple[int, int, bytes, object]], length: int) -> Iterator[tuple]:
    """Texts in blocks: their bytes, and of each text its doc, first place, offset, size and what came with it.

    A longer text goes in parts that overlap, so that each string lies whole in one part.
    """
    parts, known, size = [], [], 0
    for doc, place, text, more in rows:
        for start in range(0, max(1, len(text) - length + 1), BLOCK):
            part = text[start:start + BLOCK + length - 1]
            if size and size + len(part) > BLOCK:
                yield np.frombuffer(b"".join(parts), np.uint8), known
                parts, known, size = [], [], 0
            parts.append(part)
            known.append((doc, place + start, size, len(part), more))
            size += len(part)
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), known


def _identified(docs: DataFrame) -> DataFrame:
    """Texts with two numbers that name and order them; rows equal in doc_id and text are one."""
    digest = F.pmod(F.xxhash64("text"), F.lit(1 << 63 - START_BITS))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                       F.when(F.col("text").isNull(), 0).otherwise(digest).cast("long").alias("text_no"), "text")


def _tuples(texts: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((doc, number << START_BITS, (text.as_py() or "").encode(), None) for batch in batches for doc, number, text
                in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True))
        for data, known in _blocks(rows, length):
            doc, place, offset, size = (np.array(x, np.int64) for x in zip(*(k[:4] for k in known), strict=True))
            room = np.maximum(size - length + 1, 0)
            starts = np.repeat(offset - (np.cumsum(room) - room), room) + np.arange(room.sum())
            if not len(starts):
                continue
            prefix, cover, first, count, star = tuples_of(data, starts, length)
            # A run of strings may go on into the next text, where it begins a tuple of its own.
            own = np.searchsorted(offset, first, "right") - 1
            yield _earliest(prefix, cover, doc[own], place[own] + first - offset[own], count, star)

    return texts.mapInArrow(find, TUPLES)


def _parts(texts: DataFrame, asked: DataFrame, length: int, strings: int) -> DataFrame:
    """Tuples taken apart into at most ``strings`` each, counted from the star backwards.

    The prefix of a part is all that its strings can have in common, so few unlike parts share it.
    """
    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((doc, number << START_BITS, text.as_py().encode(), np.array([(t["place"], t["strings"], t["star"]) for t in tuples.as_py()], np.int64))
                for batch in batches for doc, number, text, tuples
                in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3), strict=True))
        for data, known in _blocks(rows, length):
            found = []
            for doc, place, offset, size, tuples in known:
                begin = np.maximum(tuples[:, 0], place)
                count = np.maximum(np.minimum(tuples[:, 0] + tuples[:, 1], place + size - length + 1) - begin, 0)
                at = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
                star = np.repeat(tuples[:, 0] + tuples[:, 2], count)
                last = star - (star - at) // strings * strings  # where the last string of the part would begin
                new = np.flatnonzero(np.append(True, (last[1:] != last[:-1]) | (star[1:] != star[:-1]))[:len(at)])
                found.append((np.full(len(new), doc), at[new], np.diff(np.append(new, len(at))), last[new], np.full(len(new), offset - place)))
            doc, place, count, last, shift = (np.concatenate(x) for x in zip(*found, strict=True))
            if len(doc):
                name, start, common = namer(data), place + shift, last + shift
                yield _earliest(name(common, common - strings + 1 + length), name(start, start + count - 1 + length), doc, place, count, last - place)

    tuples = asked.groupBy("doc", "text_no").agg(F.collect_list(F.struct("place", "strings", "star")).alias("tuples"))
    held = texts.join(tuples, ["doc", "text_no"]).dropDuplicates(["doc", "text_no"])
    return held.select("doc", "text_no", "text", "tuples").mapInArrow(take_apart, TUPLES)


def _text_no(place: str = "place") -> Column:
    return F.shiftright(place, START_BITS)


def _settle(tuples: DataFrame, prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs of strings that repeat an earlier tuple whole, and tuples that still have to be taken apart.

    ``prefixes`` holds the prefix of every tuple, for a first look that moves nothing else.  A table
    of its own is deleted after that look.
    """
    frequent = stored(prefixes.where("prefix is not null").groupBy("prefix").count().where("count > 1").select("prefix"), "repeated-names")
    if prefixes is not tuples:
        discard(prefixes)
    shared = stored(tuples.join(frequent, "prefix", "left_semi"), "suffix-tuples")
    first = stored(shared.groupBy("prefix", "cover").agg(F.min(F.struct("doc", "place", "strings", "star")).alias("first"),
                                                         F.count(F.lit(1)).alias("n")), "first-tuples")
    later = (shared.join(first.where("n > 1").select("prefix", "cover", "first"), ["prefix", "cover"])
             .where((F.col("doc") != F.col("first.doc")) | (F.col("place") != F.col("first.place"))))
    runs = stored(later.select("doc", "place", "strings"), "repeated-strings")
    differing = first.groupBy("prefix").count().where("count > 1").select("prefix")
    asked = stored(first.join(differing, "prefix", "left_semi").select("first.*").withColumn("text_no", _text_no()), "unlike-tuples")
    discard(frequent, shared, first)
    return runs, asked


def repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """Runs (doc, place, strings) of starts whose string also starts earlier."""
    run = ["doc", "place", "strings"]
    tuples = _tuples(texts, length)
    # There are many tuples: finding them twice is cheaper than keeping them.
    names = stored(tuples.select("prefix", *[F.when(F.col("prefix").isNull(), F.col(c)).alias(c) for c in run]), "suffix-names")
    runs = stored(names.where("prefix is null").select(run), "repeated-strings")
    more, asked = _settle(tuples, names)
    runs = runs.unionByName(more)
    for strings in (PART, 1):
        parts = stored(_parts(texts, asked, length, strings), "tuple-parts")
        runs = runs.unionByName(stored(parts.where("prefix is null").select(run), "repeated-strings"))
        more, asked = _settle(parts, parts)
        discard(parts)
        runs = runs.unionByName(more)
    return runs


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Take out of every text (doc_id, text) all bytes that lie in a repeated string.

    A string of ``length`` bytes is repeated if it also starts earlier: in a document of smaller
    doc_id, or earlier in the same one; the two may overlap.  All strings are judged on the texts
    as given.  Gives doc_id, n_bytes, spans (the removed runs as start and end, in bytes) and kept
    (the other bytes; a cut may split a character).  Null texts are empty.  Rows without a doc_id
    come before all others.  Rows with the same doc_id are one document if their texts are equal,
    and else ordered by a digest of the text.  Other columns are ignored.
    """
    texts = _identified(docs)
    runs = (repeated_runs(texts, length).withColumn("text_no", _text_no())
            .groupBy("doc", "text_no").agg(F.collect_list(F.struct("place", "strings")).alias("runs")))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, runs in zip(batch.column(1), batch.column(2), strict=True):
                data = (text.as_py() or "").encode()
                sizes.append(len(data))
                found, parts, upto = [], [], 0
                for start, strings in sorted((r["place"] & (1 << START_BITS) - 1, r["strings"]) for r in runs.as_py() or ()):
                    end = start + strings - 1 + length
                    if found and start <= found[-1]["end"]:
                        found[-1]["end"] = max(end, found[-1]["end"])
                    else:
                        found.append({"start": start, "end": end})
                for run in found:
                    parts.append(data[upto:run["start"]])
                    upto = run["end"]
                spans.append(found)
                kept.append(b"".join([*parts, data[upto:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span)),
                                              pa.array(kept, pa.binary())], ["doc", "n_bytes", "spans", "kept"])

    return (texts.join(runs, ["doc", "text_no"], "left").select("doc", "text", "runs")
            .mapInArrow(cut, "doc long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
            .select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "n_bytes", "spans", "kept"))
