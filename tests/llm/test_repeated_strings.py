"""Removal of repeated strings, compared with looking every string up, on made-up texts."""

import random

import pytest

from paymatch.llm import repeated_strings
from paymatch.llm.repeated_strings import remove_repeats


def plain_removal(texts, length):
    """(n_bytes, spans, kept) of texts in order."""
    seen, found = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start:start + length] in seen:
                gone[start:start + length] = b"\1" * length
            seen.add(data[start:start + length])
        edges = [i for i in range(len(data) + 1) if (i and gone[i - 1]) != (i < len(data) and gone[i])]
        found.append((len(data), [*zip(edges[::2], edges[1::2])], bytes(b for b, g in zip(data, gone) if not g)))
    return found


def made_up_texts(rng):
    words = [f"{rng.choice(['re', 'un', 'ñan', '漢'])}{rng.randrange(99)}" for _ in range(200)]
    fresh = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, original = fresh(25), fresh(80)
    edited = original.split(" ")
    texts = [None, "", "short", "a" * 700, "b" + "a" * 400, "ab" * 300, "x" * 99, fresh(40), original, original]
    for _ in range(30):
        copy = list(edited)
        copy[rng.randrange(80)] = rng.choice(words)
        texts += [" ".join(copy), fresh(rng.randrange(5, 40)) + passage + fresh(20), fresh(30)]
    return texts + [original + original[:150], "".join(map(chr, range(32, 300))), "a" * 700]


@pytest.mark.parametrize("block", [repeated_strings.BLOCK, 333])
@pytest.mark.parametrize("length", [100, 23])
def test_removal_equals_looking_every_string_up(spark, monkeypatch, block, length):
    monkeypatch.setattr(repeated_strings, "BLOCK", block)
    texts = made_up_texts(random.Random(length))
    docs = spark.createDataFrame([(7 * i - 50, t, i) for i, t in enumerate(texts)], "doc_id long, text string, doc long").repartition(5)
    got = {r["doc_id"]: (r["n_bytes"], [(s["start"], s["end"]) for s in r["spans"]], bytes(r["kept"])) for r in remove_repeats(docs, length).collect()}
    assert got == {7 * i - 50: row for i, row in enumerate(plain_removal(texts, length))}


def test_rows_without_or_with_the_same_id(spark):
    long, other = "0123456789" * 3, "abcdefghij" * 3
    rows = [(None, long), (1, long + "x"), (2, other), (2, other), (2, other + "y"), (3, None)]
    got = sorted((r["doc_id"] or 0, r["n_bytes"], len(r["kept"])) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 30).collect())
    assert got[:2] == [(0, 30, 30), (1, 31, 1)] and got[-1] == (3, 0, 0)
    assert got[2:5] in ([(2, 30, 30), (2, 30, 30), (2, 31, 1)], [(2, 30, 0), (2, 30, 0), (2, 31, 31)])
    assert remove_repeats(spark.createDataFrame(rows[:1], "doc_id long, text string").limit(0)).count() == 0
