"""Reference unit price of a bond from its reference rate.

This is the project's toy pricing rule used to generate sample quotes, not
bond mathematics: fixed-rate bonds discount a face value by whole years to
maturity, all others shave a monthly share of the rate off a base value. The
result is clamped to a fixed range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PriceRule:
    """Constants of the reference price rule."""

    fixed_rate_prefix: str = "Título Prefixado"
    face_value: float = 100000.0
    base_year: int = 2026
    floating_base: float = 1000.0
    months_per_year: float = 12.0
    floor: float = 180.0
    cap: float = 4200.0


def reference_price(name: Column, maturity: Column, rate: Column, rule: PriceRule = PriceRule()) -> Column:
    """Clamped reference price; a null rate gives null (never a clamp bound)."""
    years = F.greatest(F.lit(1), F.year(maturity) - F.lit(rule.base_year))
    fixed = F.lit(rule.face_value) / F.pow(F.lit(1.0) + rate / F.lit(100.0), years)
    floating = F.lit(rule.floating_base) * (F.lit(1.0) - rate / F.lit(100.0) / F.lit(rule.months_per_year))
    raw = F.when(name.startswith(rule.fixed_rate_prefix), fixed).otherwise(floating)
    clamped = F.least(F.greatest(raw, F.lit(rule.floor)), F.lit(rule.cap))
    return F.when(rate.isNotNull(), clamped)
