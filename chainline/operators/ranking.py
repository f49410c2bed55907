"""Scored candidates: ranking, top picks, ranking quality and marks to market."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainline.constants import CONTRACT_KEY, MARK_LOOKBACK_HOURS
from chainline.functions.labels import gain
from chainline.operators.quotes import drop_replays, latest_quote
from chainline.session import cut_lineage


def score_order(score_col: str = "ranking_score"):
    """Best first; NaN and null last; ties by contract key then quote_id."""
    s = F.col(score_col)
    return [F.when(F.isnan(s), F.lit(None)).otherwise(s).desc_nulls_last(),
            *[F.col(k).asc() for k in CONTRACT_KEY], F.col("quote_id").asc()]


def rank_recommendations(scores: DataFrame, score_col: str = "ranking_score",
                         cycle_col: str = "cycle_id") -> DataFrame:
    """Add a unique 1-based ``rank`` per scoring cycle.

    A cycle holds one poll's candidates (about a hundred), so each window
    partition is small whatever the size of the table.
    """
    w = Window.partitionBy(cycle_col).orderBy(*score_order(score_col))
    return scores.withColumn("rank", F.row_number().over(w).cast("int"))


def top_pick(scores: DataFrame, quotes: DataFrame, score_col: str = "ranking_score") -> DataFrame:
    """Each cycle's rank-1 candidate as a pick: entry price from its quote, no result.

    ``row_number() == 1`` plans as a group limit, so only one row per cycle
    reaches the join with the quotes.  Those rows are stored first: quotes are then
    narrowed to the picked ones before replays are removed.
    """
    best = cut_lineage(rank_recommendations(scores, score_col).where(F.col("rank") == 1)
                       .select("cycle_id", "cycle_time", "quote_id", *CONTRACT_KEY))
    prices = drop_replays(quotes.select("quote_id", "optionPrice", "captured_at").join(best.select("quote_id"), "quote_id", "left_semi"))
    return (best.join(prices.select("quote_id", "optionPrice"), "quote_id", "left")
            .select("cycle_id", F.col("cycle_time").alias("recommendation_time"),
                    F.col("optionPrice").alias("entry_price"), *CONTRACT_KEY,
                    F.lit(None).cast("double").alias("result")))


def ranking_ndcg(candidates: DataFrame, score_col: str = "ranking_score",
                 cycle_col: str = "cycle_id") -> DataFrame:
    """NDCG of the score order against gain ln(1 + max(relevance, 0)), per cycle.

    ``candidates`` carry ``profit_pct`` and ``loss_pct`` (realised labels).
    Both orders are windows over one cycle.  Ties in the score break by
    quote_id and, where there is one, score_id; the ideal order sorts by gain.
    """
    rows = candidates.withColumn("_gain", gain(F.col("profit_pct"), F.col("loss_pct")))
    ties = [name for name in ("quote_id", "score_id") if name in candidates.columns]
    by_score = Window.partitionBy(cycle_col).orderBy(F.col(score_col).desc(), *ties)
    by_gain = Window.partitionBy(cycle_col).orderBy(F.col("_gain").desc(), *ties)
    rows = (rows.withColumn("_r", F.row_number().over(by_score))
            .withColumn("_ir", F.row_number().over(by_gain)))
    agg = rows.groupBy(cycle_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("_gain") / F.log2(F.col("_r") + 1)).alias("_dcg"),
        F.sum(F.col("_gain") / F.log2(F.col("_ir") + 1)).alias("_idcg"))
    return agg.select(cycle_col, "n",
                      F.when(F.col("_idcg") > 0, F.col("_dcg") / F.col("_idcg")).alias("ndcg"))


def forecast_errors(pairs: DataFrame) -> DataFrame:
    """MSE and RMSE of profit and loss forecasts, plus their summed total.

    ``pairs`` has predicted_profit, predicted_loss, profit_pct, loss_pct.  A
    pair with a null or NaN side is skipped for that target.  One aggregate
    pass computes both targets.
    """
    def ok(a, b):
        return a.isNotNull() & b.isNotNull() & ~F.isnan(a) & ~F.isnan(b)

    pp, pl = F.col("predicted_profit"), F.col("predicted_loss")
    yp, yl = F.col("profit_pct"), F.col("loss_pct")
    agg = pairs.agg(
        F.count_if(ok(pp, yp)).alias("n_p"),
        F.avg(F.when(ok(pp, yp), (pp - yp) * (pp - yp))).alias("mse_p"),
        F.count_if(ok(pl, yl)).alias("n_l"),
        F.avg(F.when(ok(pl, yl), (pl - yl) * (pl - yl))).alias("mse_l"))
    rows = F.array(
        F.struct(F.lit("profit").alias("target"), F.col("n_p").alias("n"),
                 F.col("mse_p").alias("mse"), F.sqrt("mse_p").alias("rmse")),
        F.struct(F.lit("loss").alias("target"), F.col("n_l").alias("n"),
                 F.col("mse_l").alias("mse"), F.sqrt("mse_l").alias("rmse")),
        F.struct(F.lit("total").alias("target"),
                 (F.col("n_p") + F.col("n_l")).alias("n"),
                 (F.col("mse_p") + F.col("mse_l")).alias("mse"),
                 F.lit(None).cast("double").alias("rmse")))
    return agg.select(F.explode(rows).alias("r")).select(
        "r.target", F.col("r.n").cast("bigint").alias("n"), "r.mse", "r.rmse")


def mark_open_picks(picks: DataFrame, quotes: DataFrame, as_of: dt.datetime,
                    hours: float = MARK_LOOKBACK_HOURS) -> DataFrame:
    """Refresh each pick's percent result from its contract's latest quote.

    Eligible picks (recommended within ``hours`` of as_of, positive entry)
    with a priced latest quote get (latest - entry) / entry * 100; all other
    picks keep their stored result.  Picks are never removed.
    """
    latest = latest_quote(quotes, picks, as_of).select(
        *CONTRACT_KEY, F.col("optionPrice").alias("latest_price"))
    start = as_of - dt.timedelta(hours=hours)
    eligible = (F.col("recommendation_time").between(F.lit(start), F.lit(as_of))
                & (F.col("entry_price") > 0))
    fresh = (F.col("latest_price") - F.col("entry_price")) / F.col("entry_price") * 100.0
    rows = picks.join(latest, CONTRACT_KEY, "left")
    return rows.select(
        "pick_id", "recommendation_time", "entry_price", *CONTRACT_KEY, "latest_price",
        F.when(eligible & F.col("latest_price").isNotNull(), fresh)
        .otherwise(F.col("result")).alias("result"),
        (eligible & F.col("latest_price").isNotNull()).alias("_marked"))


def mark_to_market(picks: DataFrame, quotes: DataFrame, as_of: dt.datetime,
                   hours: float = MARK_LOOKBACK_HOURS) -> DataFrame:
    """Only the picks that were marked, with their fresh result."""
    return (mark_open_picks(picks, quotes, as_of, hours)
            .where(F.col("_marked")).select("pick_id", "result"))
