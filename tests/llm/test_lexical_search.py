"""Ranked search, compared with scoring every document, on made-up texts."""

import math
import random
import re

import pytest

from paymatch.llm import lexical_search
from paymatch.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_ranks(docs, items, k):
    held = [(i, terms(t)) for i, t in docs if terms(t)]
    n_docs, n_terms = len(held), sum(len(t) for _, t in held)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    rows = set()
    for item, wanted in asked.items():
        if item is None:
            continue
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in held) + 1))) for t in wanted}
        scores = []
        for doc_id, words in held:
            m = 50 + 50 * len(words) * n_docs // n_terms
            score = sum(w * (10**9 * words.count(t) // (1000 * words.count(t) + 20 * m)) for t, w in weight.items())
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.mark.parametrize("cells", [lexical_search.CELLS, 900])
def test_ranks_equal_those_of_scoring_every_document(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "LEAF", 3)
    rng = random.Random(4)
    words = ["the", "THE,of", "Ä1", "漢字", "don't", *[f"w{i}" for i in range(40)]]

    def text(n):
        return " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))

    docs = [(i, text(rng.choice([1, 5, 30, 60]))) for i in range(150)]
    docs += [(900, None), (901, ""), (902, " ,;"), (None, "w1 w2"), (903, "w7 " * 3000), *[(904 + i, docs[3][1]) for i in range(20)], docs[5]]
    items = [(i, text(8)) for i in range(6)] + [(2, "w39 w38"), (7, None), (8, "unheard"), (None, "the")]
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", lexical_search.F.lit("x")).repartition(3),
                         spark.createDataFrame(items, "item_id long, text string"), k=12).collect()
    assert {tuple(r) for r in got} == plain_ranks(docs, items, 12) and len(got) == 12 * 6


def test_empty_tables_give_no_ranks(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
