"""Merchants with similar names, compared with a comparison of all pairs on made-up names."""

import random

from paymatch.operators.lookalikes import merchant_name_lookalikes, similar_names
from tests.helpers import acquirer_df, acquirer_row


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    names = {"", "A", "ABCD", "ABCE", "ABCDE", "ABCD1", "BCDE"}
    for length in (5, 6, 9, 10, 14, 15, 21, 30):
        for _ in range(4):
            base = [rng.choice("ABÄ漢😀") for _ in range(length)]
            names.add("".join(base))
            for _ in range(12):  # up to one edit more than similar names have
                name = base.copy()
                for _ in range(rng.randint(1, length // 5 + 1)):
                    at = rng.randrange(len(name))
                    name[at:at + rng.randint(0, 1)] = rng.choice(["", "A", "B"])
                names.add("".join(name))
    found = {tuple(r) for r in similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    assert found == {(a, b) for a in names for b in names if a != b and 5 * distance(a, b) <= max(len(a), len(b))}
    assert len(found) > 100


def test_lookalikes_list_merchants_and_names(spark):
    merchants = [("M1", "Corner Shop"), ("M2", " corner shop "), ("M3", "Corner Shops"), ("M4", "Bakery"), ("M5", None),
                 ("M6", " "), (None, "Bakery"), ("M7", "Harbour Cafe"), ("M8", "HARBOUR CAFE"), ("M8", "HARBOUR CAFE")]
    rows = [acquirer_row(None, "Sale", "1", merchant_id=m, merchant_name=n) for m, n in merchants]
    found = {r["name"].upper(): (r["merchant_ids"], [n.upper() for n in r["similar_names"]])
             for r in merchant_name_lookalikes(acquirer_df(spark, rows)).collect()}
    assert found == {"CORNER SHOP": (["M1", "M2"], ["CORNER SHOPS"]), "CORNER SHOPS": (["M3"], ["CORNER SHOP"]),
                     "HARBOUR CAFE": (["M7", "M8"], [])}
