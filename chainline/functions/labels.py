"""Label and tensor expressions for training examples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainline.constants import EPS, FEATURE_COUNT


def clean_price(price: Column) -> Column:
    """A price usable as an extreme: NaN reads as missing."""
    return F.when(~F.isnan(price), price)


def excursion_labels(price: Column, hi: Column, lo: Column) -> tuple[Column, Column]:
    """Best and worst percent move from ``price`` given the future extremes.

    Extremes start at the anchor price, so profit >= 0 and loss <= 0 for a
    positive price.  Missing extremes are ignored; a zero or missing price
    gives (0, 0).
    """
    bad = price.isNull() | (price == 0) | F.isnan(price)
    top = F.greatest(price, clean_price(hi))
    bottom = F.least(price, clean_price(lo))
    profit = F.when(bad, F.lit(0.0)).otherwise((top - price) / price * 100.0)
    loss = F.when(bad, F.lit(0.0)).otherwise((bottom - price) / price * 100.0)
    return profit, loss


def relevance(profit: Column, loss: Column) -> Column:
    """Graded relevance: profit over absolute loss (plus EPS)."""
    return profit / (F.abs(loss) + F.lit(EPS))


def gain(profit: Column, loss: Column) -> Column:
    """Ranking gain ln(1 + max(relevance, 0)); tames the 1/EPS blow-up of zero loss."""
    return F.log1p(F.greatest(relevance(profit, loss), F.lit(0.0)))


def apply_mask(steps: Column, mask: Column) -> Column:
    """Replace each masked step with FEATURE_COUNT zeros."""
    zeros = F.array_repeat(F.lit(0.0), FEATURE_COUNT)
    return F.zip_with(steps, mask,
                      lambda v, m: F.when(F.coalesce(m, F.lit(False)), zeros).otherwise(v))


def all_steps_valid(steps: Column) -> Column:
    """Every step is a vector of exactly FEATURE_COUNT values."""
    return F.forall(steps, lambda s: F.coalesce(F.size(s) == FEATURE_COUNT, F.lit(False)))


def count_unmasked(mask: Column) -> Column:
    """Steps whose mask is false; a null mask counts as masked."""
    return F.size(F.filter(mask, lambda m: F.coalesce(~m, F.lit(False))))


def count_masked(mask: Column) -> Column:
    return F.size(F.filter(mask, lambda m: F.coalesce(m, F.lit(False))))
