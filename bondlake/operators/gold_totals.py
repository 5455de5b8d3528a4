"""Gold kept up to date by differences: a merge's changed rows are all that a refresh reads.

For each bond the totals keep exact sums and counts, from which replaced records are taken away, and the
extreme prices. Only where a replaced record held an extreme, or a value has no exact decimal form, are the
bond's rows read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.functions.numbers import round_half_away
from bondlake.operators import gold

#: Averaged columns and the decimals of their means, by the name of the mean.
MEANS = {"Media_PUCompraManha": ("PUCompraManha", 2), "Media_PUVendaManha": ("PUVendaManha", 2), "Media_TaxaCompra": ("CompraManha", 4)}
BOND = ["family", "Tipo"]
_EXACT = "decimal(30,10)"


def _measures(record: str) -> list[Column]:
    """One record's share of the totals; `inexact` counts values that no exact sum can hold."""
    out, inexact = [], F.lit(0)
    for column, _ in MEANS.values():
        value = F.col(f"{record}.{column}")
        exact = F.when(~F.isnan(value), value).try_cast(_EXACT)
        out += [exact.alias(f"sum_{column}"), exact.isNotNull().cast("long").alias(f"n_{column}")]
        inexact = inexact + (value.isNotNull() & exact.isNull()).cast("long")
    return [*out, inexact.cast("long").alias("inexact"), F.col(f"{record}.PUCompraManha").alias("price")]


def _sums(sign: Column | int = 1) -> list[Column]:
    names = [f"{kind}_{column}" for column, _ in MEANS.values() for kind in ("sum", "n")] + ["inexact", "n_rows"]
    return [F.sum(F.col(n) * sign).cast("decimal(38,10)" if n.startswith("sum_") else "long").alias(n) for n in names]


def totals(silver: DataFrame) -> DataFrame:
    """The totals of every bond (`family`, `Tipo`) of a Silver layer."""
    rows = silver.select(*BOND, F.struct(*silver.columns).alias("r")).select(*BOND, F.lit(1).alias("n_rows"), *_measures("r"))
    return rows.groupBy(*BOND).agg(*_sums(), F.min("price").alias("low"), F.max("price").alias("high"))


def refresh(old: DataFrame, changes: DataFrame, silver: DataFrame) -> DataFrame:
    """The totals after a merge.

    `changes` has `family`, the record's columns and the record that each `replaced`; `silver` is the merged
    layer, of which only the bonds that lost an extreme are read.
    """
    record = F.struct(*(c for c in changes.columns if c not in ("family", "replaced")))
    signed = changes.select("family", "Tipo", record.alias("r"), F.lit(1).alias("sign")).union(
        changes.filter("replaced is not null").select("family", "Tipo", F.col("replaced").alias("r"), F.lit(-1))
    )
    came, went = F.col("sign") > 0, F.col("sign") < 0
    moved = signed.select(*BOND, "sign", F.lit(1).alias("n_rows"), *_measures("r")).groupBy(*BOND).agg(
        *_sums(F.col("sign")),
        F.min(F.when(came, F.col("price"))).alias("low"), F.max(F.when(came, F.col("price"))).alias("high"),
        F.min(F.when(went, F.col("price"))).alias("low_gone"), F.max(F.when(went, F.col("price"))).alias("high_gone"),
    )
    names = [c for c in old.columns if c not in (*BOND, "low", "high")]
    same = F.col("o.family").eqNullSafe(F.col("m.family")) & F.col("o.Tipo").eqNullSafe(F.col("m.Tipo"))
    lost = (F.col("m.low_gone") <= F.col("o.low")) | (F.col("m.high_gone") >= F.col("o.high"))
    both = old.alias("o").join(moved.alias("m"), same, "full").select(
        *(F.coalesce(f"m.{c}", f"o.{c}").alias(c) for c in BOND),
        *((F.coalesce(f"o.{c}", F.lit(0)) + F.coalesce(f"m.{c}", F.lit(0))).cast(old.schema[c].dataType).alias(c) for c in names),
        F.least("o.low", "m.low").alias("low"), F.greatest("o.high", "m.high").alias("high"), F.coalesce(lost, F.lit(False)).alias("lost"),
    )
    again = both.filter("lost").select(*(F.col(c).alias(f"of_{c}") for c in BOND))
    matches = F.col("family").eqNullSafe(F.col("of_family")) & F.col("Tipo").eqNullSafe(F.col("of_Tipo"))
    return both.filter("not lost").drop("lost").unionByName(totals(silver.join(again, matches, "left_semi")))


def summary(of_totals: DataFrame, silver: DataFrame) -> DataFrame:
    """Gold from the totals; bonds with a value that has no exact decimal form are summarised from Silver."""
    def mean(column: str, scale: int) -> Column:
        total, n = f"sum_{column}", f"n_{column}"
        rounded = f"sign({total}) * ((abs({total}) + {n} * 5E-{scale + 1}BD) div ({n} * 1E-{scale}BD)) / {10 ** scale}D"
        return F.expr(f"CASE WHEN {n} > 0 THEN {rounded} END")

    plain = of_totals.filter("inexact = 0").select(
        *BOND, *(mean(*of).alias(name) for name, of in MEANS.items()),
        round_half_away(F.col("low"), 2).alias("Min_PUCompra"), round_half_away(F.col("high"), 2).alias("Max_PUCompra"), F.col("n_rows").alias("Total_Registros"),
    )
    other = of_totals.filter("inexact > 0").select(*(F.col(c).alias(f"of_{c}") for c in BOND))
    matches = F.col("family").eqNullSafe(F.col("of_family")) & F.col("Tipo").eqNullSafe(F.col("of_Tipo"))
    return plain.unionByName(gold.summarize(silver.join(other, matches, "left_semi")))
