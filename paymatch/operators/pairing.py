"""Explaining sales of one feed that have no counterpart in the other."""

from __future__ import annotations

import itertools

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymatch.feeds import ACQUIRER_COLUMNS, GATEWAY_COLUMNS
from paymatch.functions.parsing import amount, card_ending, compact_date, iso_date, strip_space
from paymatch.operators.reconciliation import resent_file_detection
from paymatch.operators.settlement import repaired_rrn
from paymatch.operators.transforms import clean_acquirer, clean_gateway
from paymatch.plans.tables import stored_table, work_dir

#: What one card bought at one merchant.
PLACE = ["merchant", "card"]


def unmatched_sales(gateway: DataFrame, acquirer: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales whose reference number no sale of the other feed has, without re-sent files.

    Acquirer numbers are repaired first; a missing number equals nothing.  Both sides have
    merchant, card (last four characters), day, amount, file_id and number (the row's place in
    its file), all present.  Rows that repeat a file and number count once.
    """
    gateway = gateway.select("file_id", "line_no", *GATEWAY_COLUMNS)
    acquirer = acquirer.select("file_id", "row_no", *ACQUIRER_COLUMNS)
    resent = stored_table(resent_file_detection(gateway, acquirer), "resent-files")

    def sales(rows: DataFrame, feed: str, kind: str, rrn: Column, merchant: str, card: str, day: Column, value: str, number: str):
        copies = resent.where(F.col("feed") == feed).select("file_id")
        return (rows.where(F.col(kind) == "Sale").join(copies, "file_id", "left_anti")
                .select("file_id", F.col(number).alias("number"), rrn.alias("rrn"), strip_space(merchant).alias("merchant"),
                        card_ending(card).alias("card"), day.alias("day"), amount(value).alias("amount")))

    g = sales(clean_gateway(gateway), "gateway", "gateway_transaction_message_type", F.col("gateway_retrieval_reference_number"),
              "gateway_merchant_id", "gateway_card_number", compact_date("gateway_local_date"), "gateway_transaction_amount", "line_no")
    a = sales(clean_acquirer(acquirer), "acquirer", "acquirer_transaction_type",
              repaired_rrn("acquirer_retrieval_reference_number")[0], "acquirer_merchant_id", "acquirer_card_number",
              iso_date("acquirer_transaction_date"), "acquirer_submitted_amount", "row_no")

    def alone(rows: DataFrame, others: DataFrame) -> DataFrame:
        found = rows.join(others.select("rrn").distinct(), "rrn", "left_anti").drop("rrn")
        return found.dropna().dropDuplicates(["file_id", "number"])

    return alone(g, a), alone(a, g)


def _nearest(sales: DataFrame) -> DataFrame:
    """Each sale's best partner: the other feed's sale of nearest amount, then day, then place.

    A sale is offered to its own day and both neighbours.  There, sorted by amount, the best
    partner is the first of the next lower or of the next higher amount, so no pairs form.
    """
    offered = sales.withColumn("at", F.explode(F.array(F.col("day"), F.date_add("day", 1), F.date_sub("day", 1))))
    # Gateway sales look on their own day only; acquirer sales are seen from there, and the reverse.
    seen = offered.where(F.col("is_gateway") & (F.col("at") == F.col("day")) | ~F.col("is_gateway"))
    seeing = offered.where(~F.col("is_gateway") & (F.col("at") == F.col("day")) | F.col("is_gateway"))

    def look(rows: DataFrame, asks: Column) -> DataFrame:
        there = F.when(~asks, F.struct("amount", "day", "file_id", "number"))
        # Offers of equal amount are told apart by days, file and number; the best stands nearest.
        far = F.abs(F.datediff("day", "at"))
        below = (Window.partitionBy(*PLACE, "at").orderBy("amount", asks, far.desc(), F.desc("file_id"), F.desc("number"))
                 .rowsBetween(Window.unboundedPreceding, 0))
        above = (Window.partitionBy(*PLACE, "at").orderBy(F.desc("amount"), asks, far.desc(), F.desc("file_id"), F.desc("number"))
                 .rowsBetween(Window.unboundedPreceding, 0))
        near = rows.withColumn("lower", F.last(there, True).over(below)).withColumn("higher", F.last(there, True).over(above))
        return (near.where(asks).withColumn("other", F.explode(F.array("lower", "higher"))).drop("lower", "higher")
                .where(F.col("other").isNotNull()))

    pairs = look(seen, F.col("is_gateway")).unionByName(look(seeing, ~F.col("is_gateway")))
    apart = F.abs(F.col("amount") - F.col("other.amount"))
    days = F.abs(F.datediff("day", "other.day"))
    best = F.min(F.struct(apart.alias("apart"), days.alias("days"), F.col("other.file_id").alias("file_id"),
                          F.col("other.number").alias("number"), F.col("other.amount").alias("amount")))
    return pairs.groupBy("is_gateway", "file_id", "number", "amount").agg(best.alias("best"))


def assign_partners(gateway: DataFrame, acquirer: DataFrame) -> DataFrame:
    """Give unmatched sales of one feed their best free partner in the other.

    Partners agree in merchant and card ending and lie at most a day apart.  Pairs are taken by
    amount difference, days apart and place in their files, each sale once.  That is the result
    of taking all pairs that are best for both their sales, again and again until none is left:
    each round is one sorted pass over the sales still free, stored before the next.
    """
    spark = gateway.sparkSession
    folder = work_dir(spark, "partners")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    g, a = unmatched_sales(gateway, acquirer)
    free = kept(g.withColumn("is_gateway", F.lit(True)).unionByName(a.withColumn("is_gateway", F.lit(False))), "free-0")
    taken = []
    for turn in itertools.count(1):
        best = _nearest(free)
        mine = best.where("is_gateway").select(
            F.col("file_id").alias("gateway_file_id"), F.col("number").alias("gateway_line_no"),
            F.col("best.file_id").alias("acquirer_file_id"), F.col("best.number").alias("acquirer_row_no"),
            (F.col("best.amount") - F.col("amount")).cast("decimal(18,2)").alias("amount_difference"),
            F.col("best.days").alias("days_apart"))
        theirs = best.where("not is_gateway").select(
            F.col("best.file_id").alias("gateway_file_id"), F.col("best.number").alias("gateway_line_no"),
            F.col("file_id").alias("acquirer_file_id"), F.col("number").alias("acquirer_row_no"))
        pairs = kept(mine.join(theirs, theirs.columns, "left_semi"), f"pairs-{turn}")
        taken.append(f"{folder}/pairs-{turn}")
        if pairs.isEmpty():
            return spark.read.schema(pairs.schema).parquet(*taken)
        gone = (pairs.select(F.lit(True).alias("is_gateway"), F.col("gateway_file_id").alias("file_id"), F.col("gateway_line_no").alias("number"))
                .unionByName(pairs.select(F.lit(False).alias("is_gateway"), F.col("acquirer_file_id").alias("file_id"),
                                          F.col("acquirer_row_no").alias("number"))))
        free = kept(free.join(gone, gone.columns, "left_anti"), f"free-{turn}")


def fewest_parts(parts: list[int], total: int) -> list[int]:
    """Places of the fewest ``parts`` (positive) that add up to ``total``; none if none do."""
    ways: dict = {0: (0, None, None)}  # sum -> (number of parts, last part's place, way before)
    for place, part in enumerate(parts):
        for reached, way in list(ways.items()):
            added = reached + part
            count = way[0] + 1
            if added <= total and (added not in ways or ways[added][0] > count):
                ways[added] = (count, place, way)
    found, way = [], ways.get(total)
    while way and way[0]:
        found.append(way[1])
        way = way[2]
    return found[::-1]


def combined_settlements(gateway: DataFrame, acquirer: DataFrame) -> DataFrame:
    """Unmatched settlements that are the exact sum of several unmatched purchases.

    The purchases share merchant, card ending and day with the settlement, and as few as
    possible are taken; a settlement that equals a single purchase is left out.  Each is judged
    alone.  Work for one settlement grows with the distinct sums below its amount, in cents.
    """
    g, a = (side.where(F.col("amount") > 0).withColumn("cents", (F.col("amount") * 100).cast("bigint"))
            for side in unmatched_sales(gateway, acquirer))
    days = [*PLACE, "day"]

    def explain(purchases: pd.DataFrame, settlements: pd.DataFrame) -> pd.DataFrame:
        purchases = purchases.sort_values(["file_id", "number"])
        cents, rows = purchases["cents"].tolist(), []
        for settled in settlements.itertuples():
            if settled.cents in cents:
                continue
            found = fewest_parts(cents, settled.cents)
            if found:
                chosen = purchases.iloc[found]
                rows.append((settled.file_id, settled.number, settled.amount, len(found),
                             [{"file_id": f, "line_no": n} for f, n in zip(chosen["file_id"], chosen["number"], strict=True)]))
        return pd.DataFrame(rows, columns=["file_id", "row_no", "amount", "n_sales", "sales"])

    several = g.groupBy(*days).count().where("count > 1").drop("count")
    return (g.join(several, days, "left_semi").groupBy(*days).cogroup(a.join(several, days, "left_semi").groupBy(*days))
            .applyInPandas(explain, "file_id bigint, row_no bigint, amount decimal(18,2), n_sales int, "
                                    "sales array<struct<file_id: bigint, line_no: bigint>>"))
