"""Bronze to Silver: validity filter, latest version per business key, date decoding.

Plan shape: one hash shuffle on (family, business key). The top-1-per-key
window is planned by Catalyst as a `WindowGroupLimit` on both sides of the
shuffle, so exact copies and superseded versions are discarded map-side before
they cross the network. Business keys are fine grained (one bond, maturity and
quote date), so even the hottest bond name spreads over many keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondlake.functions.dates import epoch_ms_to_date, epoch_ms_to_text
from bondlake.schemas import (
    BUSINESS_KEY,
    FAMILY_OF_TOPIC,
    PRICE_COLUMNS,
    RECORD_COLUMNS,
    REQUIRED_PRICES,
    VERSION_COLUMN,
)


def family_of_topic(topic: Column, families: Mapping[str, str] = FAMILY_OF_TOPIC) -> Column:
    """Family label of a topic name; unknown topics give null."""
    expr = None
    for name, family in families.items():
        expr = (F.when(topic == name, family) if expr is None else expr.when(topic == name, family))
    return expr


def with_family(df: DataFrame, topic_column: str = "topic", families: Mapping[str, str] = FAMILY_OF_TOPIC) -> DataFrame:
    """Add `family` from the topic and drop rows of unknown topics."""
    return df.withColumn("family", family_of_topic(F.col(topic_column), families)).filter(F.col("family").isNotNull())


def is_valid(required: Sequence[str] = REQUIRED_PRICES) -> Column:
    """A row is valid when every required column is non-null; NaN counts as present."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_invalid(df: DataFrame, required: Sequence[str] = REQUIRED_PRICES) -> DataFrame:
    """Keep rows whose required columns are all non-null, unchanged.

    Deliberately not `na.drop`, which would also drop NaN.
    """
    return df.filter(is_valid(required))


def version_order(version: str = VERSION_COLUMN, tiebreak: Sequence[str] = PRICE_COLUMNS) -> list[Column]:
    """Newest first: greatest version, then greatest tie-break values; nulls lowest, NaN highest."""
    return [F.col(version).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tiebreak]


def latest_per_key(
    df: DataFrame,
    key: Sequence[str] = BUSINESS_KEY,
    version: str = VERSION_COLUMN,
    tiebreak: Sequence[str] = PRICE_COLUMNS,
    partition_by: Sequence[str] = ("family",),
) -> DataFrame:
    """Keep the newest row of each key; exact copies and superseded versions go.

    Keys compare as raw values (null keys form one group). Ties on the version
    are broken by the tie-break columns, so the winner is the same under any
    row order or partitioning.
    """
    window = Window.partitionBy(*partition_by, *key).orderBy(*version_order(version, tiebreak))
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def decode_silver_columns(df: DataFrame) -> DataFrame:
    """Bronze epoch milliseconds to Silver forms: UTC dates and second-precision UTC text."""
    return df.withColumns(
        {
            "Data_Vencimento": epoch_ms_to_date(F.col("Data_Vencimento")),
            "Data_Base": epoch_ms_to_date(F.col("Data_Base")),
            "dt_update": epoch_ms_to_text(F.col("dt_update")),
        }
    )


def silver_columns() -> list[str]:
    return ["family"] + RECORD_COLUMNS


def refine_to_silver(bronze: DataFrame, families: Mapping[str, str] = FAMILY_OF_TOPIC) -> DataFrame:
    """Bronze records (with `topic`) to Silver rows (with `family`).

    Validity is checked before deduplication, so a newer invalid row never
    hides an older valid one. Versions are compared on raw milliseconds,
    before they are truncated to text.
    """
    return (
        with_family(bronze.select("topic", *RECORD_COLUMNS), families=families)
        .transform(drop_invalid)
        .transform(latest_per_key)
        .transform(decode_silver_columns)
        .select(*silver_columns())
    )


def version_as_of(bronze: DataFrame, as_of_ms: int) -> DataFrame:
    """Bronze rows stamped at or before an instant (null stamps excluded)."""
    return bronze.filter(F.col(VERSION_COLUMN) <= F.lit(as_of_ms))
