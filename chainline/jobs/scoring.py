"""Jobs over scored candidates, picks and the two models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainline.catalog import read_table
from chainline.constants import CONTRACT_KEY, WINDOW_STEPS
from chainline.functions.labels import all_steps_valid
from chainline.jobs.training import examples as run_examples, training_table
from chainline.operators import ranking as rk
from chainline.operators import tracking
from chainline.operators.examples import train_val_split
from chainline.operators.models import Forecaster, Ranker, fit_forecaster as fit_fc, fit_forest, fit_ranker as fit_rk
from chainline.operators.quotes import max_captured_at
from chainline.plans import recommend as rec
from chainline.plans import training as plan
from chainline.plans.retrain import retrain_models as retrain_plan, walk_forward as walk_plan
from chainline.session import work_dir
from chainline.sources import tables
from chainline.sources.published import load_models, publish_models

# A lookback long enough to cover any stored history (labels of old scores).
ALL_HISTORY_HOURS = 24 * 366 * 50


def _scores(spark: SparkSession, root: str) -> DataFrame:
    """Model-service responses with exact repeats removed."""
    return read_table(spark, root, "model_scores").dropDuplicates(["score_id"])


def _served_scores(spark: SparkSession, root: str) -> DataFrame:
    """Earlier cycles' responses and the latest ones, each without repeats; ``source`` names the table."""
    history = read_table(spark, root, "score_history").dropDuplicates(["score_id"])
    return (history.withColumn("source", F.lit("score_history"))
            .unionByName(_scores(spark, root).withColumn("source", F.lit("model_scores"))))


def realised_labels(spark: SparkSession, root: str) -> DataFrame:
    q = read_table(spark, root, "option_quotes")
    return plan.label_excursions(q, max_captured_at(q), ALL_HISTORY_HOURS) \
        .select("quote_id", "profit_pct", "loss_pct")


def _labelled_scores(spark: SparkSession, root: str) -> DataFrame:
    return _served_scores(spark, root).join(realised_labels(spark, root), "quote_id")


def rank_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, candidates ranked by score (best first, unique ranks)."""
    return rk.rank_recommendations(_scores(spark, root)).select(
        "cycle_id", "rank", "quote_id", "ranking_score", "predicted_profit", "predicted_loss")


def top_pick(spark: SparkSession, root: str) -> DataFrame:
    """Each cycle's best candidate as a pick, appended to a picks table."""
    picks = rk.top_pick(_scores(spark, root), read_table(spark, root, "option_quotes"))
    table = work_dir(spark, "picks") + "/paper_picks"
    tables.append_picks(picks, table)
    return tables.append_picks(picks, table)


def ranking_ndcg(spark: SparkSession, root: str) -> DataFrame:
    """NDCG per cycle of the served score order against realised gain."""
    rows = _labelled_scores(spark, root)
    rows = rows.where(F.col("ranking_score").isNotNull() & ~F.isnan("ranking_score"))
    return rk.ranking_ndcg(rows)


def forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """MSE and RMSE of the served forecasts against realised labels."""
    return rk.forecast_errors(_labelled_scores(spark, root))


def mark_open_picks(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every pick with a refreshed result where eligible, written as the new picks table."""
    q = read_table(spark, root, "option_quotes")
    picks = read_table(spark, root, "paper_picks")
    marked = rk.mark_open_picks(picks, q, as_of or max_captured_at(q)).drop("_marked")
    return tables.write_picks(marked, work_dir(spark, "picks") + "/paper_picks")


def mark_to_market(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Fresh percent results of the eligible, quoted picks."""
    q = read_table(spark, root, "option_quotes")
    return rk.mark_to_market(read_table(spark, root, "paper_picks"), q, as_of or max_captured_at(q))


def track_picks(spark: SparkSession, root: str) -> DataFrame:
    """Every pick marked through all poll cycles; written as the new picks table."""
    q = read_table(spark, root, "option_quotes")
    cycles = q.select(F.col("intervalTimestamp").alias("at")).distinct()
    tracked = tables.write_picks(tracking.track_picks(read_table(spark, root, "paper_picks"), q, cycles),
                                 work_dir(spark, "picks") + "/paper_picks")
    return tracked.select("pick_id", "marks", "first_marked", "last_marked", "best", "worst", "result")


def backtest_ranking(spark: SparkSession, root: str) -> DataFrame:
    """What the top pick of each earlier cycle earned in four hours."""
    scores = read_table(spark, root, "score_history").dropDuplicates(["score_id"])
    return tracking.backtest_ranking(scores, read_table(spark, root, "option_quotes"))


def inference_windows(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Fresh quotes whose last forty quotes span at most four hours."""
    q = read_table(spark, root, "option_quotes")
    return rec.inference_windows(q, as_of or max_captured_at(q))


def inference_vectors(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Scorable windows packaged with ticker, type and contract details."""
    q = read_table(spark, root, "option_quotes")
    m = read_table(spark, root, "moment_totals")
    return rec.inference_vectors(q, m, as_of or max_captured_at(q)).select(
        "quote_id", "time_series_data", "ticker", "option_type", "raw_features")


def select_eval_batch(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen recent open, unlabelled quotes with valid windows, in capture order."""
    q = read_table(spark, root, "option_quotes")
    return rec.select_eval_batch(q, read_table(spark, root, "labeled_anchors"),
                                 read_table(spark, root, "moment_totals"), max_captured_at(q))


def _version(tag: str) -> str:
    return f"{tag}-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S')}"


def fit_forecaster(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Fit on the weekday-run training table; predictions for the validation rows."""
    rows = training_table(spark, root)
    split = train_val_split(rows, seed).cache()
    val = split.where(F.col("split") == "val")
    model = fit_fc(split.where(F.col("split") == "train"), val, seed=seed, patience=10)
    model.save(f"{work_dir(spark, 'models')}/{_version('forecaster')}/forecaster")
    return model.predict(val).select("quote_id", "pred_profit", "pred_loss")


def _predicted():
    """Whether a response has both predictions as numbers."""
    profit, loss = F.col("predicted_profit"), F.col("predicted_loss")
    return profit.isNotNull() & loss.isNotNull() & ~F.isnan(profit) & ~F.isnan(loss)


def _fitted_ranker(spark: SparkSession, root: str, seed: int, models: str | None = None) -> Ranker:
    """A ranker fitted on earlier cycles, published as a version together with the forecaster.

    That is the one last published in the folder ``models``, or else fitted on the latest run's examples.
    """
    rows = _labelled_scores(spark, root).where("source = 'score_history'").where(_predicted())
    ranker = fit_rk(rows, seed=seed)
    forecaster = load_models(spark, models)[0] if models else fit_forest(run_examples(spark, root), seed)
    folder, version = models or work_dir(spark, "models"), _version("ranker")
    publish_models(spark, folder, version, forecaster, ranker)
    return load_models(spark, folder, version)[1]


def fit_ranker(spark: SparkSession, root: str, models: str | None = None, seed: int = 7) -> DataFrame:
    """Fit a ranker on earlier cycles' forecasts against realised gain; a score for every response.

    Responses without both predictions have no score.
    """
    ranker = _fitted_ranker(spark, root, seed, models)
    scored = ranker.score(_served_scores(spark, root))
    return scored.select("source", "score_id", F.when(_predicted(), F.col("fitted_score")).alias("fitted_score"))


def score_ranker(spark: SparkSession, root: str, models: str | None = None, seed: int = 7) -> DataFrame:
    """Score every served candidate, ranked per cycle.

    The ranker is the one last published in the folder ``models``, or else fitted on earlier cycles.
    """
    ranker = load_models(spark, models)[1] if models else _fitted_ranker(spark, root, seed)
    scored = ranker.score(_scores(spark, root).drop("ranking_score"), "ranking_score")
    return rk.rank_recommendations(scored).select(
        "score_id", "cycle_id", "quote_id", "predicted_profit", "predicted_loss",
        "ranking_score", "rank")


def current_models(spark: SparkSession, root: str, models: str | None = None, seed: int = 7) -> tuple[Forecaster, Ranker]:
    """The models last published in the folder ``models``; without one, the latest run's examples are fitted first."""
    if models is None:
        models = work_dir(spark, "models")
        retrain_plan(run_examples(spark, root), models, _version("run"), seed=seed)
    return load_models(spark, models)


def score_forecasts(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Forecast both moves for every valid 40-step window of the lookback."""
    q = read_table(spark, root, "option_quotes")
    m = read_table(spark, root, "moment_totals")
    fc, _ = current_models(spark, root, models)
    rows = plan.windowed_slice(q, m, max_captured_at(q))
    rows = rows.where((F.col("rn") >= WINDOW_STEPS) & all_steps_valid(F.col("vectors")))
    from chainline.functions.features import option_type_code, ticker_code
    rows = rows.select("quote_id", F.col("vectors").alias("time_series_data"),
                       F.col("masks").alias("masking_array"),
                       ticker_code(F.col("underlyingSymbol")).alias("ticker_embedding"),
                       option_type_code(F.col("optionType")).alias("option_type_embedding"))
    return fc.predict(rows).select("quote_id", "pred_profit", "pred_loss")


def recommend(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Score the fresh cycle, rank it and store its top pick; the ranked list."""
    q = read_table(spark, root, "option_quotes")
    m = read_table(spark, root, "moment_totals")
    as_of = max_captured_at(q)
    fc, rker = current_models(spark, root, models)
    ranked, pick = rec.recommend(q, m, as_of, fc, rker, cycle_id=int(as_of.timestamp()))
    tables.append_picks(pick, work_dir(spark, "picks") + "/paper_picks")
    return ranked.select("cycle_id", "rank", "quote_id", "predicted_profit", "predicted_loss",
                         "ranking_score", *CONTRACT_KEY)


def retrain_models(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Refit both models on the training table and publish them as one version."""
    rows = training_table(spark, root)
    _, _, preds = retrain_plan(rows, work_dir(spark, "models"), _version("retrain"), seed=seed)
    labels = rows.select("quote_id", F.col("predicted_profit_percentage").alias("profit_pct"),
                         F.col("predicted_loss_percentage").alias("loss_pct"))
    return preds.join(labels, "quote_id")


def walk_forward(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Each labelling run's examples scored by the models published after the run before it."""
    scored = walk_plan(training_table(spark, root), work_dir(spark, "models"), seed)
    if scored is None:
        return spark.createDataFrame([], "quote_id string, run_date date, version date, pred_profit double, pred_loss double, ranking_score double")
    return scored
