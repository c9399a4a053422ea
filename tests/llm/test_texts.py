"""Operators on documents, compared with plain calculations on small made-up rows."""

import functools
import os
import random
import re
import struct
import sys
import zlib

import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paymatch.llm import encoding, similar_sets, toxicity
from paymatch.llm.decontamination import drop_leaked, find_leaks
from paymatch.llm.packing import pack_sequences
from paymatch.llm.personal_data import find_personal_data, mask_personal_data
from paymatch.llm.queries import document_token_counts
from paymatch.llm.records import read_records, unframe, frame, write_records
from paymatch.llm.similar_sets import near_duplicates
from paymatch.llm.storage import shared_folder
from paymatch.llm.token_counts import count_tokens
from paymatch.plans.tables import checkpoint_root

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
ODD_TEXTS = [None, "", " ", "a", "a  b\n\n c\t", "it's  12,5 €…", "x<|endoftext|> y  <|endoftext|>", "ÄÖ ΣΑΣ é 漢字",
             "\x1c\x85\xa0 nbsp", "don't  stop\r\n", "word " * 3000, "long" * 2000, "a  b\n\n c\t"]


def documents(spark, texts, extra="n_tokens long, ids string"):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, t, 7, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra}").repartition(3)


tokenizer = functools.cache(Tokenizer.from_file)


def encoded(path, text):
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_token_counts_and_their_cache(spark, scratch):
    docs, cache = documents(spark, ODD_TEXTS), os.path.join(scratch, "counts")
    for _ in range(2):  # the second time every count comes from the cache
        got = {r["doc_id"]: (r["n_tokens"], r["n_bytes"], r["ids"]) for r in count_tokens(docs, cache, WORDS).collect()}
        assert got == {i: (len(encoded(WORDS, t)), len((t or "").encode()), "kept") for i, t in enumerate(ODD_TEXTS)}
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("digest").distinct().count()
    assert count_tokens(docs.limit(0), os.path.join(scratch, "none"), WORDS).count() == 0


def test_later_runs_find_the_counts_of_earlier_ones(spark, scratch):
    documents(spark, ODD_TEXTS).write.parquet(f"{scratch}/documents.parquet")
    seen = []
    for _ in range(2):
        rows = document_token_counts(spark, scratch).collect()
        assert {r["doc_id"]: r["n_tokens"] for r in rows} == {i: len(encoded(WORDS, t)) for i, t in enumerate(ODD_TEXTS)}
        stored = spark.read.option("recursiveFileLookup", True).parquet(f"{checkpoint_root(spark)}/paymatch/token-counts*")
        seen.append(stored.count())
    assert seen[0] == seen[1]


def test_records_come_back_as_written(spark):
    folder = shared_folder(spark, "test-records")
    index = write_records(documents(spark, ODD_TEXTS), folder, BYTES, end_id=2)
    before = 0
    for row in sorted(read_records(index, folder).collect(), key=lambda r: r["doc_id"]):
        ids = [*encoded(BYTES, ODD_TEXTS[row["doc_id"]]), 2]
        assert (row["start"], bytes(row["ids"])) == (before, struct.pack(f"<{len(ids)}I", *ids))
        before += len(ids)
    assert index.count() == len(ODD_TEXTS)


def test_records_without_an_id_come_first(spark):
    folder = shared_folder(spark, "test-records")
    docs = spark.createDataFrame([(-5, "a"), (None, "b c"), (7, "d"), (None, None), (0, "e")], "doc_id long, text string")
    rows = sorted(read_records(write_records(docs, folder, BYTES, end_id=2), folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, None, -5, 0, 7]
    texts = [struct.pack(f"<{len(ids)}I", *ids) for ids in ([*encoded(BYTES, t), 2] for t in ("b c", None))]
    assert sorted(bytes(r["ids"]) for r in rows[:2]) == sorted(texts)


def test_damaged_record_is_noticed():
    record = bytearray(frame(5, struct.pack("<3I", 1, 2, 70000)))
    assert unframe(memoryview(record)) == (5, struct.pack("<3I", 1, 2, 70000))
    record[-6] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        unframe(memoryview(record))


def test_packing_loses_and_repeats_no_id(spark):
    rows = pack_sequences(documents(spark, ODD_TEXTS), BYTES, end_id=1, length=64).collect()
    pieces = {}
    for row in rows:
        ids = struct.unpack("<64I", row["ids"])
        at = 0
        for piece in row["pieces"]:
            assert piece["offset"] == at
            at += piece["length"]
            pieces.setdefault(piece["doc_id"], []).append((piece["start"], ids[piece["offset"]:at]))
        assert at == row["n_ids"]
    for i, text in enumerate(ODD_TEXTS):
        assert [x for _, part in sorted(pieces[i]) for x in part] == [*encoded(BYTES, text), 1]
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert pack_sequences(documents(spark, []), BYTES, end_id=1).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    base = [rnd.choice(words) for _ in range(60)]
    texts = [*ODD_TEXTS, " ".join(base), " ".join(base).upper(), "one two three", "One  two\nthree"]
    for _ in range(60):  # copies around the asked similarity of each other
        copy = base.copy()
        for _ in range(rnd.randrange(1, 4)):
            copy[rnd.randrange(60)] = rnd.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(rnd.choice(words) for _ in range(20)) + " " + " ".join(base[:15]) for _ in range(40)]

    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets, labels = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if x == high else x for x in labels]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (len(s), labels[i]) for i, s in enumerate(sets)}


def test_families_just_too_unlike_are_not_compared_member_by_member(spark, monkeypatch):
    base = [f"w{i}" for i in range(100)]
    other = [f"x{i}" if i in (20, 40, 60) else w for i, w in enumerate(base)]  # 81 of 111 shingles in common
    texts = [" ".join([*family[:-1], f"end{i}"]) for family in (base, other) for i in range(40)]
    compared = []
    check = similar_sets._similar
    monkeypatch.setattr(similar_sets, "_similar", lambda pairs, rows: compared.append(pairs.count()) or check(pairs, rows))
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: i // 40 * 40 for i in range(80)}
    assert sum(compared) < 400  # there are 1600 pairs of unlike members


def test_only_texts_of_compared_sets_are_moved(spark, monkeypatch):
    texts = [" ".join([*(f"d{i}w{j}" for j in range(15)), "one phrase that all share"]) for i in range(20)]
    texts.append(texts[0] + " end")
    moved = []
    keep = similar_sets.stored

    def stored(df, purpose):
        table = keep(df, purpose)
        if purpose == "compared-texts":
            moved.append(table.count())
        return table

    monkeypatch.setattr(similar_sets, "stored", stored)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: i % 20 for i in range(21)}
    assert sum(moved) == 2


def test_tokens_of_the_same_sets_count_together(spark):
    rows = [(token, key, 50) for token in range(40) for key in (1, 2)] + [(token, key, 50) for token in (98, 99) for key in (1, 2, 3)]
    merged = similar_sets._merged(spark.createDataFrame(rows, "token long, set_key long, n int")).collect()
    assert sorted((r["set_key"], r["n"], r["weight"]) for r in merged) == [(1, 50, 2), (1, 50, 40), (2, 50, 2), (2, 50, 40), (3, 50, 2)]
    assert len({r["token"] for r in merged}) == 2


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    one, two = (" ".join(f"{sign}{i}" for i in range(40)) for sign in "xy")
    rows = [(1, one), (2, one + " end"), (1, two), (3, two + " end"), (3, two + " end"), (None, two + " last"), (None, "a b")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"], r["component_id"]) for r in found), key=str) == sorted(
        [(1, 1), (2, 1), (1, 1), (3, 1), (3, 1), (None, 1), (None, None)], key=str)


def test_leaks_with_replaced_words(spark):
    rnd = random.Random(2)
    item = [f"q{i}" for i in range(20)]
    around = [[f"d{rnd.randrange(900)}" for _ in range(30)] for _ in range(4)]
    changed = [w if i not in (3, 8, 13, 17) else "other" for i, w in enumerate(item)]
    texts = [" ".join(around[0] + item + around[1]), " ".join(around[2] + changed).upper(), " ".join(item[:6] + around[3]),
             " ".join(around[3]), None, ""]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, ""), (6, "too short")], "item_id long, text string")
    found = {r["doc_id"]: (r["item_id"], r["first_word"], r["n_words"], r["n_equal"]) for r in find_leaks(docs, benchmark).collect()}
    assert found == {0: (9, 30, 20, 20), 1: (9, 30, 20, 16)}
    assert {r["doc_id"] for r in drop_leaked(docs, benchmark).collect()} == {2, 3, 4, 5}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_benchmark_is_searched_without_passing_through_the_driver(spark, monkeypatch):
    def watched(fetch):
        def run(frame, *args, **named):
            assert not {"text", "item_words"} & set(frame.columns)
            return fetch(frame, *args, **named)
        return run

    item = " ".join(f"q{i}" for i in range(20))
    docs = documents(spark, [f"w{i} {item}" for i in range(1500)])  # more than one task joins
    benchmark = spark.createDataFrame([(1, item), (2, item), (2, item + " more")], "item_id long, text string")
    for name in ("toLocalIterator", "collect", "toPandas", "toArrow"):
        monkeypatch.setattr(type(benchmark), name, watched(getattr(type(benchmark), name)))
    found = find_leaks(docs, benchmark)
    monkeypatch.undo()
    assert {tuple(r) for r in found.collect()} == {(d, i, 1, 20, 20) for d in range(1500) for i in (1, 2)}
    assert found.count() == 3000


def test_personal_data(spark):
    # Made-up addresses and numbers; the card and account numbers are the usual public examples.
    texts = ["mail a.b@x.org_c@y.de now", "call +49 (30) 1234-567 or +1", "ip 10.0.0.255 and 10.0.0.256, 1.2.3.4.5.6.7.8",
             "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "IBAN GB82 WEST 1234 5698 7654 32",
             "\U0001f600 x@y.zz", None, "", "7" * 50000, "a" * 50000 + "@"]
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["personal_data"]]
             for r in find_personal_data(documents(spark, texts)).collect()}
    assert spans == {0: [("email", 5, 14), ("email", 14, 21)], 1: [("phone", 5, 22)],
                     2: [("ip", 3, 13), ("ip", 30, 37), ("ip", 38, 45)], 3: [("card", 5, 24)], 4: [("iban", 5, 32)],
                     5: [("email", 2, 8)], 6: [], 7: [], 8: [], 9: []}
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(documents(spark, texts)).collect()}
    assert masked[3] == "card <card>, not 4111 1111 1111 1112" and masked[6] is None and masked[5] == "\U0001f600 <email>"


def test_overlapping_personal_data_is_masked_to_its_end(spark):
    # Made up for the test: the card number's span starts at the last digit of the address.
    texts = ["at 10.0.0.0 4111 1111 1111 1111 end"]
    assert mask_personal_data(documents(spark, texts)).first()["text"] == "at <ip><card> end"


def test_toxicity_on_held_out_rows(spark):
    rnd = random.Random(1)
    plain = [f"wort{i}" for i in range(300)]
    rows = []
    for i in range(800):  # invented insults: a stem that takes many endings
        words = [rnd.choice(plain) for _ in range(30)]
        if toxic := i % 5 == 0:
            words[3:5] = [f"grolf{rnd.choice('aeiou')}{rnd.choice('nmrst')}", "grolfen"]
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.drop("text").where("doc_id % 4 != 1"))
    held = toxicity.score(docs.where("doc_id % 4 = 1"), model).collect()
    assert sum((r["toxicity"] >= 0.5) == (r["toxic"] == 1) for r in held) >= 0.95 * len(held)
    odd = toxicity.score(documents(spark, [None, "", "you idiot"]), toxicity.fit(docs.drop("toxic").limit(0), docs.limit(0)))
    assert all(0 <= r["toxicity"] <= 1 for r in odd.collect())
    assert odd.where(F.col("toxicity") >= 0.5).count() == 0


def test_ids_stay_right_while_pieces_are_forgotten(monkeypatch):
    rng = random.Random(3)
    texts = [t or "" for t in ODD_TEXTS] + ["a\x00b c\x7fd \x1f"] + [" ".join(f"w{rng.randrange(60)}x{rng.randrange(9)}" for _ in range(40)) for _ in range(60)]
    for limit in (1, 20, 300):
        monkeypatch.setattr(encoding, "MEMO_PIECES", limit)
        for path in (BYTES, WORDS):
            encode = encoding.Encoder(path)
            assert [list(struct.unpack(f"<{len(i) // 4}I", i)) for i in map(encode, texts)] == [encoded(path, t) for t in texts]


def test_words_are_searched_only_where_letters_and_marks_do_not_show_them():
    encode, searched = encoding.Encoder(BYTES), []
    find = encode._split
    encode._split = lambda piece: searched.append(piece) or find(piece)
    text = "One größer, naïve... words!) don't end.\nHere 漢字 'tis x2 — dogs' '"
    assert encode(text) == struct.pack(f"<{len(encoded(BYTES, text))}I", *encoded(BYTES, text))
    assert searched == ["One", " don't", " end.\nHere", " 'tis", " '", " x2", " —"]


def test_letters_are_the_same_to_python_and_to_the_word_pattern():
    letters = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalpha())
    assert regex.fullmatch(r"\p{L}+", letters)
