"""How two tokenizers cut the same texts: which of their tokens lie over each other, and how often.

Every text is encoded twice.  Where tokens of both end at the same byte, a group ends; every two
tokens that share bytes are linked.  Links are kept the inverted way: for each pair of ids and
each block of documents, which documents of the block link them.  The number of links that a
document has for a pair is written in binary, one set of documents (a *plane*) for each digit.

* The planes' sizes, each times its digit's worth, add up to the pair's links in the corpus; the
  size of their union counts its documents.
* These counts then go back along the same postings and are summed for each document.

A plane is a sorted list of 16-bit places in the block, or a bitmap where that is smaller.  No
pair has more than one row for each block, so frequent pairs need no care.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from paymatch.llm.encoding import byte_signs
from paymatch.llm.storage import stored

#: A pair of ids is one number: the first id in the high bits, the second in this many low ones.
ID_BITS, PLACE_BITS, PLANE_BITS = 20, 16, 6
#: Characters and documents in a block, and distinct words remembered from one block to the next.
BLOCK_CHARS, BLOCK_DOCS, MEMO_WORDS = 4_000_000, 1 << PLACE_BITS, 300_000
#: Spaces that start a new word for every tokenizer: no white space stands beside them.
_TIGHT_SPACE = re.compile(r"(?<=\S) (?=\S)")
_RARE_SPACE = re.compile(r"[^\S \n]")
_DOCUMENT = ["n_a", "n_b", "n_groups", "n_links"]
_ROWS = pa.schema([("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), *[(c, pa.int64()) for c in _DOCUMENT],
                   ("groups_sha256", pa.string()), ("pair", pa.int64()), ("planes", pa.list_(pa.binary()))])
_SPARK_ROWS = ("block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
               "groups_sha256 string, pair long, planes array<binary>")


class Aligner:
    """Aligns words, with a space before each, and remembers them by number."""

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        import sentencepiece
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(first)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        model = sentencepiece.SentencePieceProcessor(model_file=second)
        hidden = byte_signs()
        signs = {chr(hidden.get(byte, byte)): byte for byte in range(256)}
        added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
        vocabulary = {i: t for t, i in tokenizer.get_vocab().items()}
        self._a_bytes = [added[i] if i in added else bytes(signs[c] for c in vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)]
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self._b_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._a_sizes, self._b_sizes = (np.array([*map(len, x)], np.int64) for x in (self._a_bytes, self._b_bytes))
        self._encode_a = lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        self._encode_b = lambda text: model.encode(text)
        self.forget()

    def forget(self) -> None:
        """Start anew; the numbers given out so far lose their meaning."""
        self.numbers: dict[str, int] = {}
        self.groups: list[str | None] = []
        self._sizes, self._pairs = [np.zeros((0, 4), np.int64)], [np.zeros(0, np.int64)]

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """For all words n_a, n_b, n_groups and n_links, and the pairs that they link, one after the other."""
        self._sizes, self._pairs = [np.concatenate(self._sizes)], [np.concatenate(self._pairs)]
        return self._sizes[0], self._pairs[0]

    def learn(self, words: list[str]) -> None:
        """Align new words, most of them in one go; a word that a tokenizer changes gets no groups."""
        waiting = [[w for w in words if w and not w[0].isspace() and not w[-1].isspace()]]
        waiting += [[w] for w in set(words).difference(waiting[0])]
        while waiting:
            part = waiting.pop()
            if not part or self._align(part):
                continue
            if len(part) > 1:  # look for the words that don't come back
                waiting += [part[:len(part) // 2], part[len(part) // 2:]]
                continue
            self.numbers[part[0]] = len(self.groups)
            self.groups.append(None)
            self._sizes.append(np.zeros((1, 4), np.int64))

    def _align(self, words: list[str]) -> bool:
        text = " ".join(words)
        a, b = self._encode_a(" " + text), self._encode_b(text)
        data = (" " + text).encode()
        if b"".join(map(self._a_bytes.__getitem__, a)) != data or b"".join(map(self._b_bytes.__getitem__, b)) != data:
            return False
        a_ids, b_ids = np.array(a, np.int64), np.array(b, np.int64)
        a_ends, b_ends = np.cumsum(self._a_sizes[a_ids]), np.cumsum(self._b_sizes[b_ids])
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        # Each stretch between two neighbouring ends lies in one token of either: that is a link.
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        twice = np.append(ends[1:] == ends[:-1], False)
        ends, common = ends[~twice], ends[twice]
        if (common[np.searchsorted(common, word_ends)] != word_ends).any():
            return False
        pairs = a_ids[np.searchsorted(a_ends, ends)] << ID_BITS | b_ids[np.searchsorted(b_ends, ends)]
        upto = np.array([np.searchsorted(x, word_ends, "right") for x in (a_ends, b_ends, common, ends)]).T
        self._sizes.append(np.diff(upto, axis=0, prepend=0))
        self._pairs.append(pairs)
        a_texts, b_texts, parts = [*map(str, a)], [*map(str, b)], []
        i = j = 0
        for i_end, j_end in zip(np.searchsorted(a_ends, common, "right").tolist(), np.searchsorted(b_ends, common, "right").tolist(), strict=True):
            parts.append(f"{','.join(a_texts[i:i_end])}|{','.join(b_texts[j:j_end])}")
            i, j = i_end, j_end
        start, number = 0, len(self.groups)
        for word, end in zip(words, upto[:, 2].tolist(), strict=True):
            self.numbers[word] = number
            self.groups.append(";".join(parts[start:end]))
            start, number = end, number + 1
        return True


@functools.cache
def aligner(first: str, second: str) -> Aligner:
    """The worker's aligner for two tokenizer files."""
    return Aligner(first, second)


def words_of(text: str) -> list[str]:
    """A text cut where both tokenizers start anew."""
    spaced = f" {text} ".replace("\n", " ")
    return _TIGHT_SPACE.split(text) if "  " in spaced or _RARE_SPACE.search(text) else text.split(" ")


def planes_of(links: np.ndarray, docs: int) -> tuple[np.ndarray, pa.Array]:
    """Pairs and their planes, from one number for each link: the pair and the document's place."""
    links.sort()
    first = np.flatnonzero(np.append(True, links[1:] != links[:-1])[:len(links)])
    entries, times = links[first], np.diff(np.append(first, len(links)))
    pair, place = entries >> PLACE_BITS, entries & (1 << PLACE_BITS) - 1
    keys = []
    for plane in range(int(times.max(initial=0)).bit_length()):
        held = (times >> plane & 1).astype(bool)
        keys.append((pair[held] << PLANE_BITS | plane) << PLACE_BITS | place[held])
    # A plane that no document needs has no row in the keys; an empty one holds its place.
    keys = np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
    plane_keys, starts, sizes = np.unique(keys >> PLACE_BITS, return_index=True, return_counts=True)
    pairs, first_plane = np.unique(plane_keys >> PLANE_BITS, return_index=True)
    highest = plane_keys[np.append(first_plane[1:], len(plane_keys)) - 1] & (1 << PLANE_BITS) - 1 if len(pairs) else np.zeros(0, np.int64)
    list_offsets = np.append(0, np.cumsum(highest + 1))
    slots = np.repeat(list_offsets[:-1], np.diff(np.append(first_plane, len(plane_keys)))) + (plane_keys & (1 << PLANE_BITS) - 1)
    places = (keys & (1 << PLACE_BITS) - 1).astype("<u2")
    bitmap = docs // 16 * 2 + 3  # bytes, an odd number: lists have an even one
    lengths = np.zeros(list_offsets[-1], np.int64)
    lengths[slots] = np.minimum(2 * sizes, bitmap)
    offsets = np.append(0, np.cumsum(lengths))
    data = np.zeros(offsets[-1], np.uint8)
    dense = 2 * sizes > bitmap
    listed = np.repeat(~dense, sizes)
    within = np.arange(len(places)) - np.repeat(starts, sizes)
    at = (np.repeat(offsets[slots], sizes) + 2 * within)[listed]
    data[at], data[at + 1] = places[listed] & 255, places[listed] >> 8
    for k in np.flatnonzero(dense).tolist():
        bits = np.zeros(8 * bitmap, np.uint8)
        bits[places[starts[k]:starts[k] + sizes[k]]] = 1
        data[offsets[slots[k]]:offsets[slots[k] + 1]] = np.packbits(bits, bitorder="little")
    binary = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    return pairs, pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), binary)


def links_in(planes: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every document in every row: the row, the document's place and how many links it has."""
    offsets = np.asarray(planes.offsets)
    binary = planes.values
    ends = np.frombuffer(binary.buffers()[1], np.int32)[binary.offset:binary.offset + len(binary) + 1].astype(np.int64)
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
    slots = np.arange(offsets[0], offsets[-1])
    row = np.repeat(np.arange(len(planes)), np.diff(offsets))
    plane = slots - offsets[row]
    starts, lengths = ends[slots], ends[slots + 1] - ends[slots]
    listed = np.where(lengths % 2, 0, lengths // 2)
    owner = np.repeat(np.arange(len(slots)), listed)
    at = np.repeat(starts - 2 * (np.cumsum(listed) - listed), listed) + 2 * np.arange(len(owner))
    owners, places = [owner], [data[at].astype(np.int64) | data[at + 1].astype(np.int64) << 8]
    for k in np.flatnonzero(lengths % 2).tolist():
        found = np.flatnonzero(np.unpackbits(data[starts[k]:starts[k] + lengths[k]], bitorder="little"))
        owners.append(np.full(len(found), k))
        places.append(found)
    owner = np.concatenate(owners)
    # Planes hold different digits of the same numbers: their union is what is added up here.
    keys, inverse = np.unique(row[owner] << PLACE_BITS | np.concatenate(places), return_inverse=True)
    times = np.zeros(len(keys), np.int64)
    np.add.at(times, inverse, np.int64(1) << plane[owner])
    return keys >> PLACE_BITS, keys & (1 << PLACE_BITS) - 1, times


def _align_blocks(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Rows of two kinds: one for each document, and the postings (pair, planes) of each block."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(first, second)
        number = TaskContext.get().partitionId() << 32
        doc_ids, texts, chars = [], [], 0

        def rows(n: int, **columns) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in _ROWS], schema=_ROWS)

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal number, doc_ids, texts, chars
            if len(known.groups) > MEMO_WORDS:
                known.forget()
            words = [words_of(t) if t else [] for t in texts]
            known.learn([*{w for own in words for w in own if w not in known.numbers}])
            numbers = [[*map(known.numbers.__getitem__, own)] for own in words]
            prints = []
            for place, own in enumerate(numbers):
                groups = [*map(known.groups.__getitem__, own)]
                if None in groups:  # the tokens of a word don't give it back
                    groups, numbers[place] = [], []
                prints.append(hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            sizes, pairs = known.tables()
            place = np.repeat(np.arange(len(texts)), [len(own) for own in numbers])
            word = np.fromiter((n for own in numbers for n in own), np.int64, len(place))
            totals = np.zeros((len(texts), 4), np.int64)
            np.add.at(totals, place, sizes[word])
            yield rows(len(texts), block=pa.array(np.full(len(texts), number)), place=pa.array(np.arange(len(texts)), pa.int32()),
                       doc_id=pa.array(doc_ids, pa.int64()), groups_sha256=pa.array(prints, pa.string()),
                       **{c: pa.array(totals[:, i]) for i, c in enumerate(_DOCUMENT)})
            count = sizes[word, 3]
            starts = (np.cumsum(sizes[:, 3]) - sizes[:, 3])[word]
            at = np.repeat(starts - (np.cumsum(count) - count), count) + np.arange(count.sum())
            found, planes = planes_of(pairs[at] << PLACE_BITS | np.repeat(place, count), len(texts))
            for start in range(0, len(found), 100_000):
                part = found[start:start + 100_000]
                yield rows(len(part), block=pa.array(np.full(len(part), number)), pair=pa.array(part), planes=planes.slice(start, len(part)))
            number, doc_ids, texts, chars = number + 1, [], [], 0

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids.append(doc_id)
                texts.append(text.as_py())
                chars += len(texts[-1] or "")
                if chars >= BLOCK_CHARS or len(texts) == BLOCK_DOCS:
                    yield from close()
        if texts:
            yield from close()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _SPARK_ROWS)


def pair_counts(postings: DataFrame) -> DataFrame:
    """Of every pair of ids (pair, first_id, second_id) its documents and links in the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, _, times = links_in(batch.column(1))
            links = np.zeros(batch.num_rows, np.int64)
            np.add.at(links, row, times)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.bincount(row, minlength=batch.num_rows)), pa.array(links)],
                                             ["pair", "n_docs", "n_links"])

    return (postings.select("pair", "planes").mapInArrow(count, "pair long, n_docs long, n_links long")
            .groupBy("pair").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links"))
            .select("pair", F.shiftright("pair", ID_BITS).alias("first_id"),
                    F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1)).alias("second_id"), "n_docs", "n_links"))


def align_tokenizers(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Align two tokenizers over all ``docs`` (doc_id, text).

    ``first`` is a byte-level file of the tokenizers library and encodes a space and the text;
    ``second`` is a sentencepiece file, which adds that space itself.  Gives doc_id, n_a, n_b
    (tokens), n_groups, n_links, n_best (links whose pair is the most frequent of its second
    id), count_sum (corpus-wide links of the pair, summed over the document's links) and
    groups_sha256.  Texts that are null or empty, or that the tokens of either do not give back
    byte for byte, have zeros and an empty digest.  Repeated rows count each; other columns are
    ignored.
    """
    rows = stored(_align_blocks(docs, first, second), "aligned-tokens")
    postings = rows.where(F.col("pair").isNotNull()).select("block", "pair", "planes")
    counts = stored(pair_counts(postings), "pair-counts")
    most = counts.groupBy("second_id").agg(F.max("n_links").alias("most"))
    scores = counts.join(most, "second_id").select("pair", "n_links", (F.col("n_links") == F.col("most")).alias("best"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}  # two numbers for each document of a block
        for batch in batches:
            block, n_links, best = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2, 3))
            row, place, times = links_in(batch.column(1))
            for number in np.unique(block).tolist():
                own = block[row] == number
                if number not in sums:
                    sums[number] = np.zeros((BLOCK_DOCS, 2), np.int64)
                np.add.at(sums[number][:, 0], place[own], times[own] * best[row[own]])
                np.add.at(sums[number][:, 1], place[own], times[own] * n_links[row[own]])
        for number, held in sums.items():
            place = np.flatnonzero(held[:, 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(place), number)), pa.array(place, pa.int32()), pa.array(held[place, 0]), pa.array(held[place, 1])],
                ["block", "place", "n_best", "count_sum"])

    # Postings and pairs both grow with the corpus: the join is shuffled at every size.
    sums = (postings.join(scores.hint("merge"), "pair").select("block", "planes", "n_links", "best").repartition("block")
            .mapInArrow(add_up, "block long, place int, n_best long, count_sum long"))
    documents = rows.where(F.col("pair").isNull()).drop("pair", "planes")
    zero = F.lit(0).cast("long")
    return documents.join(sums, ["block", "place"], "left").select(
        "doc_id", *_DOCUMENT, F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
