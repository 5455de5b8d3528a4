"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlake.session import run_folder


def components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest reachable node) for every node of `edges` (`a`, `b`, longs).

    Turns of two steps: every node's larger neighbours move to its smallest neighbour, then every
    node's smaller neighbours do. Each turn about halves the paths, is written to the shared folder
    and read again, and no node's neighbours are ever gathered in one place.
    """
    spark, folder, turn, before = edges.sparkSession, run_folder(edges.sparkSession, "components"), 0, None

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))

    pairs = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        pairs.write.parquet(f"{folder}/{turn}")
        pairs = spark.read.parquet(f"{folder}/{turn}")
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct()
            )
        before, turn = state, turn + 1
        both = pairs.union(pairs.select("b", "a"))
        pairs = both.join(smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = pairs.join(smallest(pairs), "a")
        pairs = (
            down.select("b", "least").filter("b != least").union(down.select("a", "least")).toDF("a", "b").distinct()
        )
