"""Merchants that may be registered twice: equal or nearly equal names under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymatch.operators.settlement import merchant_name_variants
from paymatch.plans.tables import work_dir

#: Names are similar if one in so many characters of the longer one differs at most.
ONE_IN = 5


def similar_names(names: DataFrame) -> DataFrame:
    """All pairs (name, other) of different ``names`` (name, no repeats) that are similar, in both orders.

    They are if the fewest single characters to insert, delete or replace are at most a fifth of
    the longer name's.  A name that may differ in k characters is cut into k + 1 parts, so a
    similar name holds one of them unchanged, hardly moved.  Only names that meet along such a
    part are compared.
    """
    def start(part: str) -> str:
        return f"({part}) * longer div (edits + 1)"

    # Parts of the longer name, by its length and the part's number.
    parts = (names.selectExpr("name", "length(name) as longer", f"length(name) div {ONE_IN} as edits").where("edits > 0")
             .withColumn("part", F.expr("explode(sequence(0L, edits))"))
             .selectExpr("name", "longer", "part", f"substring(name, int({start('part')} + 1), int({start('part + 1')} - {start('part')})) as piece"))
    # Where a name as long or shorter could hold them: what is inserted or deleted before and behind a part is bounded.
    held = (names.selectExpr("name as other", "length(name) as own", f"explode(sequence(length(name), int(length(name) * {ONE_IN} div {ONE_IN - 1}))) as longer")
            .selectExpr("*", f"longer div {ONE_IN} as edits").where("edits > 0")
            .withColumn("part", F.expr("explode(sequence(0L, edits))"))
            .selectExpr("*", f"{start('part')} as at", f"{start('part + 1')} - {start('part')} as size",
                        "explode(sequence(-((edits + longer - own) div 2), (edits - longer + own) div 2)) as moved")
            .where("at + moved >= 0 and at + moved + size <= own")
            .selectExpr("other", "longer", "part", "substring(other, int(at + moved + 1), int(size)) as piece").distinct())
    pairs = (parts.join(held, ["longer", "part", "piece"])
             .where((F.col("name") != F.col("other")) & (ONE_IN * F.levenshtein("name", "other") <= F.col("longer")))
             .select("name", "other"))
    return pairs.unionByName(pairs.select(F.col("other").alias("name"), F.col("name").alias("other"))).distinct()


def merchant_name_lookalikes(acquirer: DataFrame) -> DataFrame:
    """Names that several merchants have or that are similar to another merchant's name.

    Each merchant counts with its canonical name; merchants without one are left out.
    """
    merchants = (merchant_name_variants(acquirer).where(F.col("canonical_name") != "")
                 .groupBy(F.col("canonical_name").alias("name")).agg(F.array_sort(F.collect_set("merchant_id")).alias("merchant_ids")))
    path = work_dir(acquirer.sparkSession, "merchant-names")
    merchants.write.parquet(path)
    merchants = acquirer.sparkSession.read.schema(merchants.schema).parquet(path)
    similar = similar_names(merchants.select("name")).groupBy("name").agg(F.array_sort(F.collect_set("other")).alias("similar_names"))
    return (merchants.join(similar, "name", "left")
            .where((F.size("merchant_ids") > 1) | F.col("similar_names").isNotNull())
            .select("name", "merchant_ids", F.coalesce("similar_names", F.array().cast("array<string>")).alias("similar_names")))
