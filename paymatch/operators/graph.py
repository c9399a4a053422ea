"""Connected components of the merchant-terminal graph."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymatch.functions.parsing import strip_space
from paymatch.plans.tables import work_dir


def _node(prefix: str, column: str):
    v = strip_space(column)
    return F.when(v.isNotNull() & (v != ""), F.concat(F.lit(prefix), v))


def merchant_terminal_edges(gateway: DataFrame, acquirer: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes ('M:' merchant, 'T:' terminal) and undirected edges between the
    merchant and terminal named on the same row of either feed."""
    pairs = (gateway.select(_node("M:", "gateway_merchant_id").alias("m"), _node("T:", "gateway_terminal_id").alias("t"))
             .unionByName(acquirer.select(_node("M:", "acquirer_merchant_id").alias("m"),
                                          _node("T:", "acquirer_terminal_id").alias("t")))
             .distinct())
    nodes = (pairs.select(F.col("m").alias("node")).unionByName(pairs.select(F.col("t").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    linked = pairs.where(F.col("m").isNotNull() & F.col("t").isNotNull())
    edges = (linked.select(F.col("m").alias("src"), F.col("t").alias("dst"))
             .unionByName(linked.select(F.col("t").alias("src"), F.col("m").alias("dst"))))
    return nodes, edges


def component_labels(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (src, dst; any direction).

    Alternates two steps until nothing changes: every node passes its smallest neighbour
    to its larger neighbours, then to its smaller ones.  Paths shrink by a constant
    share, so a chain of n nodes takes about log n rounds.  Minima are combined before
    the shuffle and stars meet their centre in a join, so a hub needs no special care.
    Every round starts from a table in the shared work folder: earlier work is neither
    repeated nor lost.
    """
    folder = work_dir(edges.sparkSession, "component-links")

    def kept(links: DataFrame, number: int) -> DataFrame:
        links.write.parquet(f"{folder}/{number}")
        return links.sparkSession.read.schema(links.schema).parquet(f"{folder}/{number}")

    def step(links: DataFrame, larger: bool) -> DataFrame:
        # links: src > dst.  Larger: all neighbours count and the larger ones are relinked.
        around = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) if larger else links
        least = around.groupBy("src").agg(F.min("dst").alias("least"))
        least = least.withColumn("least", F.least("src", "least"))
        moved = around.join(least, "src")
        if larger:
            moved = moved.where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        else:
            moved = (moved.select(F.col("dst").alias("src"), F.col("least").alias("dst"))
                     .unionByName(least.select("src", F.col("least").alias("dst"))))
        return moved.where(F.col("src") != F.col("dst")).distinct()

    def state(links: DataFrame):
        return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()

    links = kept(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                 .where(F.col("src") != F.col("dst")).distinct(), 0)
    before, now = None, state(links)
    for number in itertools.count(1):
        if before == now:
            break
        links = kept(step(step(links, larger=True), larger=False), number)
        before, now = now, state(links)
    return (links.select(F.col("src").alias("node"), F.col("dst").alias("label"))
            .unionByName(links.select(F.col("dst").alias("node"), F.col("dst").alias("label")).distinct()))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node text of its component, and give its size."""
    linked = component_labels(edges).withColumnRenamed("label", "component")
    labels = nodes.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        "node",
        F.when(F.col("node").startswith("M:"), "merchant").otherwise("terminal").alias("kind"),
        "component", "component_size")
