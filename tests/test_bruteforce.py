"""Window, graph and estimate operators against brute-force answers on
small generated logs, including odd rows (NULLs, invalid dates, repeats)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from paymatch.feeds import GATEWAY_COLUMNS
from paymatch.operators import approx, gateway_reports as gw, graph
from paymatch.operators.ordering import global_rank

BASE = dt.datetime(2026, 3, 1)


def make_log(spark, n=400, seed=7):
    """Invented gateway detail rows clustered in time on a few cards."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = BASE + dt.timedelta(seconds=rnd.randrange(0, 4 * 86400, 37))
        row = {c: None for c in GATEWAY_COLUMNS}
        row.update(
            gateway_record_type=rnd.choice(["D"] * 8 + ["d", None]),
            gateway_transaction_message_type=rnd.choice(["01", "01", "03", "03", "05", "04"]),
            gateway_card_number=rnd.choice(["411111******1111", "522222******2222", "4000123412341234", None]),
            gateway_transaction_amount=rnd.choice(["10.00", "10.00", "25.50", "7"]),
            gateway_local_date=t.strftime("%Y%m%d") if rnd.random() > 0.03 else "20260230",
            gateway_local_time=t.strftime("%H%M%S"),
            gateway_retrieval_reference_number=rnd.choice([f"{rnd.randrange(10**11, 10**12)}", "000000000000",
                                                           "100000000001", None]),
            gateway_response_code=rnd.choice(["00", "00", "00", "05"]),
            gateway_terminal_id=rnd.choice(["T1", "T1", "T1", "T2", "T3", None]),
            gateway_merchant_id=rnd.choice(["M1", "M1", "M2", None]),
        )
        rows.append((1 + i // 100, i % 100 + 1, *[row[c] for c in GATEWAY_COLUMNS]))
    rows += rows[:5]  # repeated lines
    schema = "file_id long, line_no long, " + ", ".join(f"{c} string" for c in GATEWAY_COLUMNS)
    return spark.createDataFrame(rows, schema)


def _clean_rows(df):
    out = []
    for r in df.collect():
        d = r.asDict()
        if d["gateway_record_type"] in (None, "H", "T"):
            continue
        d["type"] = {"01": "Authorization", "03": "Sale", "04": "Refund", "05": "Reversal"}.get(
            d["gateway_transaction_message_type"], d["gateway_transaction_message_type"])
        try:
            d["t"] = dt.datetime.strptime(d["gateway_local_date"] + d["gateway_local_time"], "%Y%m%d%H%M%S")
        except (TypeError, ValueError):
            d["t"] = None
        out.append(d)
    return out


def test_card_velocity_matches_brute_force(spark):
    log = make_log(spark, 600)
    got = {r.card_number: (r.max_in_hour, r.window_start)
           for r in gw.card_velocity(log, threshold=2).collect()}
    seen, rows = set(), []
    for d in _clean_rows(log):
        key = tuple(d[c] for c in GATEWAY_COLUMNS)
        if d["t"] is None or d["gateway_response_code"] != "00" or d["gateway_card_number"] is None or key in seen:
            continue
        seen.add(key)
        rows.append((d["gateway_card_number"], d["t"]))
    expected = {}
    for card in {c for c, _ in rows}:
        times = sorted(t for c, t in rows if c == card)
        counts = [(sum(1 for u in times if t <= u < t + dt.timedelta(hours=1)), t) for t in times]
        best = max(n for n, _ in counts)
        if best >= 2:
            expected[card] = (best, min(t for n, t in counts if n == best))
    assert {k: (v[0], v[1].replace(tzinfo=None)) for k, v in got.items()} == expected


def test_stale_authorizations_match_brute_force(spark):
    log = make_log(spark, 500, seed=11)
    got = {(r.file_id, r.line_no) for r in gw.stale_authorizations(log, horizon_hours=24).collect()}
    rows = [d for d in _clean_rows(log) if d["t"] is not None]
    expected = set()
    for a in rows:
        if not (a["type"] == "Authorization" and a["gateway_response_code"] == "00"
                and a["gateway_retrieval_reference_number"] and a["gateway_merchant_id"]):
            continue
        done = any(b["type"] in ("Sale", "Reversal")
                   and b["gateway_retrieval_reference_number"] == a["gateway_retrieval_reference_number"]
                   and b["gateway_merchant_id"] == a["gateway_merchant_id"]
                   and a["t"] <= b["t"] <= a["t"] + dt.timedelta(hours=24) for b in rows)
        if not done:
            expected.add((a["file_id"], a["line_no"]))
    assert got == expected


def test_duplicate_charges_match_brute_force(spark):
    log = make_log(spark, 500, seed=5)
    got = sorted(tuple(r) for r in gw.duplicate_charges(log, max_seconds=3600).collect())
    rows = [d for d in _clean_rows(log) if d["t"] is not None and d["type"] == "Sale"
            and d["gateway_card_number"] and d["gateway_merchant_id"] and d["gateway_transaction_amount"]]
    expected = set()
    for a in rows:
        for b in rows:
            gap = (b["t"] - a["t"]).total_seconds()
            same = (a["gateway_card_number"], a["gateway_merchant_id"], a["gateway_transaction_amount"]) == \
                   (b["gateway_card_number"], b["gateway_merchant_id"], b["gateway_transaction_amount"])
            rrn_equal = (a["gateway_retrieval_reference_number"] is not None
                         and a["gateway_retrieval_reference_number"] == b["gateway_retrieval_reference_number"])
            before = (a["t"], a["file_id"], a["line_no"]) < (b["t"], b["file_id"], b["line_no"])
            if same and not rrn_equal and 0 <= gap <= 3600 and before:
                expected.add((a["file_id"], a["line_no"], b["file_id"], b["line_no"], int(gap)))
    assert got == sorted(expected)


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"M:{rnd.randrange(30)}", f"T:{rnd.randrange(40)}") for _ in range(45)]
    nodes = {n for e in edges for n in e} | {"M:lonely"}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    nodes_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    both = edges + [(b, a) for a, b in edges]
    edges_df = spark.createDataFrame(both, "src string, dst string")
    got = {r.node: (r.component, r.component_size) for r in graph.connected_components(nodes_df, edges_df).collect()}
    assert got == expected


def test_heavy_terminals_meet_their_bounds(spark):
    rnd = random.Random(1)
    ids = ["HOT"] * 3000 + ["WARM"] * 150 + [f"T{rnd.randrange(2000)}" for _ in range(10000)]
    rnd.shuffle(ids)
    rows = [(i, i, "D", None, "03", None, None, None, None, None, None, None, None, None, None, None, t)
            for i, t in enumerate(ids)]
    schema = ("file_id long, line_no long, gateway_record_type string, gateway_record_sequence string, "
              "gateway_transaction_message_type string, gateway_card_number string, gateway_transaction_amount string, "
              "gateway_system_trace_no string, gateway_local_time string, gateway_local_date string, "
              "gateway_card_expiry_date string, gateway_pos_entry_mode string, gateway_retrieval_reference_number string, "
              "gateway_authorization_code string, gateway_response_code string, gateway_merchant_id string, "
              "gateway_terminal_id string")
    df = spark.createDataFrame(rows, schema).repartition(6)
    got = {r.terminal_id: r.est_rows for r in approx.approx_heavy_terminals(df).collect()}
    n = len(ids)
    assert "HOT" in got and "WARM" in got          # 3000/13150 and 150/13150 = 1.1%
    for t, est in got.items():
        exact = ids.count(t)
        assert abs(est - exact) <= n / 1000
        assert exact / n >= 0.009
    assert approx.approx_heavy_terminals(df.limit(0)).count() == 0


def test_quantiles_are_data_values_within_rank_error(spark):
    rnd = random.Random(2)
    amounts = [f"{rnd.randrange(100, 100000) / 100:.2f}" for _ in range(3000)]
    rows = [(i, i, "D", "03", a, "M1") for i, a in enumerate(amounts)]
    df = spark.createDataFrame(rows, "file_id long, line_no long, gateway_record_type string, "
                                     "gateway_transaction_message_type string, gateway_transaction_amount string, "
                                     "gateway_merchant_id string")
    r = approx.approx_amount_quantiles(df).collect()[0]
    values = sorted(float(a) for a in amounts)
    n = len(values)
    for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        assert float(got) in values
        ranks = [i + 1 for i, v in enumerate(values) if v == float(got)]
        assert any(abs(k - q * n) <= max(1, 0.01 * n) for k in ranks)


def test_global_rank_is_consecutive_in_order(spark):
    rnd = random.Random(4)
    rows = [(rnd.randrange(50), f"p{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "m int, path string").repartition(7)
    got = [(r.m, r.path, r.rank) for r in global_rank(df, ["m", "path"]).collect()]
    expected = [(m, p, k + 1) for k, (m, p) in enumerate(sorted(rows))]
    assert sorted(got, key=lambda x: x[2]) == expected


def test_masking_is_idempotent_and_keeps_ends(spark):
    # Card numbers made up for the test.
    cards = ["4000123412341234", "411111******1111", "x 12345678901234567890 y", "1234567890123", None]
    df = spark.createDataFrame([(i, i, c) for i, c in enumerate(cards)],
                               "file_id long, line_no long, gateway_card_number string")
    once = {r.file_id: (r.card_number, r.was_full) for r in gw.mask_card_numbers(df).collect()}
    assert once[0] == ("400012******1234", True)
    assert once[1] == ("411111******1111", False)
    assert once[2] == ("x 12345678901234567890 y", False)  # a 20-digit run is not a card number
    assert once[3] == ("123456***0123", True)
    assert once[4] == (None, False)
    again = df.select("file_id", "line_no", gw.mask_card(F.col("gateway_card_number")).alias("gateway_card_number"))
    twice = {r.file_id: r.card_number for r in gw.mask_card_numbers(again).collect()}
    assert twice == {k: v[0] for k, v in once.items()}
