"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each constant computes one job's result over the stored tables, registered as
views under their table names (option_quotes, moment_totals, ...).  They are
written from the job definitions, independently of the Spark plans, and the
test suite compares every job with its statement.  Shared pieces (the default
as_of, the replay-free quotes, the trading clock, point-in-time statistics and
the labelling slice) are common table expressions composed below.
"""

from __future__ import annotations

# The seven vocabulary tickers in code order (MSFT is 1 ... TSLA is 7).
_TICKERS = "['MSFT', 'NVDA', 'AMZN', 'META', 'AAPL', 'GOOGL', 'TSLA']"
_KEY = "underlyingSymbol, expirationDate, strikePrice, optionType"
_SERIES = f"PARTITION BY {_KEY} ORDER BY intervalTimestamp, captured_at, quote_id"


def _in_market(col: str) -> str:
    """Monday-Friday, 08:30 <= local time < 15:00 in America/Chicago; null is false."""
    local = f"timezone('America/Chicago', {col})"
    return (f"coalesce(isodow({local}) <= 5 AND hour({local}) * 60 + minute({local}) >= 510 "
            f"AND hour({local}) * 60 + minute({local}) < 900, false)")


def _isnan(col: str) -> str:
    """NaN test that DuckDB cannot fold away.

    Parquet min/max statistics leave NaN out, and DuckDB's optimizer then
    decides ``isnan(col)`` is always false; a round trip through text hides
    the statistics from it.
    """
    return f"isnan(CAST(CAST({col} AS VARCHAR) AS DOUBLE))"


_AS_OF = "run_at AS (SELECT max(captured_at) AS as_of FROM option_quotes)"
_DISTINCT = "dq AS (SELECT DISTINCT ON (quote_id) * FROM option_quotes)"

# The ten statistics values, in feature order, over columns p, u, s, i, e, v.
_STAT_FEATURES = [
    ("optionPriceRatioToUnderlying", "CASE WHEN u = 0 THEN 0.0::DOUBLE ELSE p / u END"),
    ("optionPriceRatioToIntrinsicValue", "CASE WHEN i = 0 THEN 0.0::DOUBLE ELSE p / (i * 100.0) END"),
    ("optionPriceRatioToExtrinsicValue", "CASE WHEN e = 0 THEN 0.0::DOUBLE ELSE p / (e * 100.0) END"),
    ("strikePriceRatioToUnderlying", "CASE WHEN u = 0 THEN 0.0::DOUBLE ELSE s / u END"),
    ("strikePriceRatioToOptionPrice", "CASE WHEN p = 0 THEN 0.0::DOUBLE ELSE s / p END"),
    ("volatility", "impliedVolatility::DOUBLE"),
    ("theta", "theta::DOUBLE"),
    ("vega", "vega::DOUBLE"),
    ("gamma", "gamma::DOUBLE"),
    ("log10Volume", "CASE WHEN v >= 0 THEN log10(v + 1e-6) ELSE 0.0::DOUBLE END"),
]
_STAT_INPUT = (
    "coalesce(optionPrice, 1e-6) AS p, coalesce(underlyingPrice, 1e-6) AS u, "
    "coalesce(strikePrice, 1e-6) AS s, coalesce(intrinsicValue, 1e-6) AS i, "
    "coalesce(extrinsicValue, 1e-6) AS e, coalesce(volume, 0)::DOUBLE AS v")
_STAT_LIST = "[" + ", ".join(expr for _, expr in _STAT_FEATURES) + "]"
_STAT_STRUCTS = "[" + ", ".join(
    f"{{'idx': {k + 1}, 'feature': '{name}', 'value': {expr}}}"
    for k, (name, expr) in enumerate(_STAT_FEATURES)) + "]"

# The eleven model values before scaling; nulls read as 0.
_MODEL_INPUT = (
    "coalesce(optionPrice, 0)::DOUBLE AS p0, coalesce(underlyingPrice, 0)::DOUBLE AS u0, "
    "coalesce(strikePrice, 0)::DOUBLE AS s0, coalesce(intrinsicValue, 0)::DOUBLE AS i0, "
    "coalesce(extrinsicValue, 0)::DOUBLE AS e0, coalesce(volume, 0)::DOUBLE AS v0, "
    "coalesce(hoursToExpiration, 0)::DOUBLE AS h0")
_MODEL_LIST = (
    "[p0 / (u0 + 1e-6), "
    "CASE WHEN i0 > 0 THEN p0 / (i0 * 100.0 + 1e-6) ELSE 0.0::DOUBLE END, "
    "CASE WHEN e0 > 0 THEN p0 / (e0 * 100.0 + 1e-6) ELSE 0.0::DOUBLE END, "
    "s0 / (u0 + 1e-6), "
    "CASE WHEN p0 > 0 THEN s0 / (p0 + 1e-6) ELSE 0.0::DOUBLE END, "
    "coalesce(impliedVolatility, 0)::DOUBLE, coalesce(theta, 0)::DOUBLE, "
    "coalesce(vega, 0)::DOUBLE, coalesce(gamma, 0)::DOUBLE, "
    "CASE WHEN v0 > 0 THEN log10(v0 + 1e-6) ELSE 0.0::DOUBLE END, h0 / 336.0]")


def _std(n: str, s: str, q: str) -> str:
    mean = f"({s} / {n})"
    var = f"({q} / {n} - {mean} * {mean})"
    return f"CASE WHEN {var} > 1e-12 * {mean} * {mean} THEN sqrt({var}) ELSE 0.0 END"


# Point-in-time moments per (group, capture time, feature): stored totals plus
# every distinct open-market quote of the group captured at or before it.
_PIT = f"""
pit_in AS (
  SELECT quote_id, underlyingSymbol, optionType, captured_at,
         (NOT maskWhenTraining AND underlyingSymbol <> '' AND optionType <> '') AS is_open,
         {_STAT_INPUT}, impliedVolatility, theta, vega, gamma
  FROM dq),
pit_rows AS (
  SELECT underlyingSymbol, optionType, captured_at, is_open, unnest({_STAT_STRUCTS}) AS f
  FROM pit_in),
snap AS (
  SELECT underlyingSymbol, optionType, captured_at, f.idx AS idx, f.feature AS feature,
         sum(CASE WHEN is_open AND NOT isnan(f.value) THEN 1 ELSE 0 END) AS c,
         sum(CASE WHEN is_open AND NOT isnan(f.value) THEN f.value ELSE 0.0 END) AS s,
         sum(CASE WHEN is_open AND NOT isnan(f.value) THEN f.value * f.value ELSE 0.0 END) AS q
  FROM pit_rows GROUP BY ALL),
cum AS (
  SELECT underlyingSymbol, optionType, captured_at, idx, feature,
         sum(c) OVER w AS c, sum(s) OVER w AS s, sum(q) OVER w AS q
  FROM snap
  WINDOW w AS (PARTITION BY underlyingSymbol, optionType, feature ORDER BY captured_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pit AS (
  SELECT cum.underlyingSymbol, cum.optionType, cum.captured_at, cum.idx, cum.feature,
         cum.c + coalesce(t.count, 0) AS n,
         cum.s + coalesce(t.sum, 0.0) AS s,
         cum.q + coalesce(t.sum_sq, 0.0) AS q
  FROM cum LEFT JOIN moment_totals t
    ON t.underlyingSymbol = cum.underlyingSymbol AND t.optionType = cum.optionType
   AND t.feature = cum.feature),
pit_stats AS (
  SELECT *, s / n AS mean, {_std('n', 's', 'q')} AS std FROM pit WHERE n > 0),
zrows AS (
  SELECT d.quote_id, p.idx,
         CASE WHEN p.n > 0 THEN
              CASE WHEN {_std('p.n', 'p.s', 'p.q')} = 0 THEN 0.0::DOUBLE
                   ELSE (d.mv[p.idx] - p.s / p.n) / ({_std('p.n', 'p.s', 'p.q')}) END
              ELSE d.mv[p.idx] END AS z,
         p.n
  FROM (SELECT quote_id, underlyingSymbol, optionType, captured_at, {_MODEL_LIST} AS mv
        FROM (SELECT *, {_MODEL_INPUT} FROM dq)) d
  JOIN pit p USING (underlyingSymbol, optionType, captured_at)),
norm AS (
  SELECT z.quote_id,
         CASE WHEN max(z.n) > 0 THEN list(z.z ORDER BY z.idx) || [any_value(d.h0) / 336.0] END
           AS normalizedData
  FROM zrows z JOIN (SELECT quote_id, coalesce(hoursToExpiration, 0)::DOUBLE AS h0 FROM dq) d
    USING (quote_id)
  GROUP BY z.quote_id)"""

# The labelling slice at as_of: replay-free known-ticker quotes of the last 96
# hours with their vectors, in-market flag, series position and ledger flag.
_SLICE = f"""
slice AS (
  SELECT dq.*, norm.normalizedData,
         {_in_market('dq.intervalTimestamp')} AS in_market,
         dq.quote_id IN (SELECT quote_id FROM labeled_anchors) AS labeled
  FROM dq JOIN norm USING (quote_id), run_at
  WHERE dq.intervalTimestamp BETWEEN as_of - INTERVAL 96 HOUR AND as_of
    AND dq.underlyingSymbol IN (SELECT unnest({_TICKERS}))),
win AS (
  SELECT *, row_number() OVER w AS rn,
         list(normalizedData) OVER (w ROWS BETWEEN 39 PRECEDING AND CURRENT ROW) AS vectors,
         list(maskWhenTraining) OVER (w ROWS BETWEEN 39 PRECEDING AND CURRENT ROW) AS masks
  FROM slice WINDOW w AS ({_SERIES})),
fut AS (
  SELECT quote_id,
         max(CASE WHEN NOT {_isnan('optionPrice')} THEN optionPrice END) OVER f AS hi,
         min(CASE WHEN NOT {_isnan('optionPrice')} THEN optionPrice END) OVER f AS lo,
         count(*) OVER f AS n_future
  FROM slice WHERE in_market
  WINDOW f AS ({_SERIES} ROWS BETWEEN 1 FOLLOWING AND 39 FOLLOWING)),
anchors AS (
  SELECT win.*, fut.hi, fut.lo,
         CASE WHEN optionPrice IS NULL OR optionPrice = 0 THEN 0.0
              ELSE (greatest(optionPrice, coalesce(fut.hi, optionPrice)) - optionPrice)
                   / optionPrice * 100.0 END AS profit,
         CASE WHEN optionPrice IS NULL OR optionPrice = 0 THEN 0.0
              ELSE (least(optionPrice, coalesce(fut.lo, optionPrice)) - optionPrice)
                   / optionPrice * 100.0 END AS loss
  FROM win JOIN fut USING (quote_id)
  WHERE win.rn >= 40 AND fut.n_future = 39 AND win.optionPrice IS NOT NULL
    AND len(list_filter(win.vectors, lambda x: x IS NULL OR len(x) <> 11)) = 0
    AND len(list_filter(win.masks, lambda m: m = false)) >= 1),
examples AS (
  SELECT quote_id, {_KEY}, intervalTimestamp,
         coalesce(list_position({_TICKERS}, underlyingSymbol), 0)::BIGINT AS ticker_embedding,
         coalesce(list_position(['CALL', 'PUT'], optionType), 0)::BIGINT AS option_type_embedding,
         vectors AS time_series_data, masks AS masking_array,
         profit AS predicted_profit_percentage, loss AS predicted_loss_percentage,
         (SELECT CAST(timezone('UTC', as_of) AS DATE) FROM run_at) AS run_date, rn
  FROM anchors WHERE NOT labeled)"""

_TRAINING = f"WITH {_AS_OF},\n{_DISTINCT},{_PIT},{_SLICE}\n"

# Forward extremes and labels over a replay-free known-ticker slice.
_LABEL_SLICE = f"""
lslice AS (
  SELECT dq.*, {_in_market('dq.intervalTimestamp')} AS in_market,
         count(*) OVER (PARTITION BY {_KEY}) AS n_rows
  FROM dq, run_at
  WHERE dq.intervalTimestamp BETWEEN as_of - INTERVAL {{hours}} HOUR AND as_of
    AND dq.underlyingSymbol IN (SELECT unnest({_TICKERS}))),
lfut AS (
  SELECT quote_id, {_KEY}, intervalTimestamp, optionPrice, n_rows,
         max(CASE WHEN NOT {_isnan('optionPrice')} THEN optionPrice END) OVER f AS hi,
         min(CASE WHEN NOT {_isnan('optionPrice')} THEN optionPrice END) OVER f AS lo,
         count(*) OVER f AS n_future
  FROM lslice WHERE in_market
  WINDOW f AS ({_SERIES} ROWS BETWEEN 1 FOLLOWING AND 39 FOLLOWING)),
labels AS (
  SELECT *,
         CASE WHEN optionPrice IS NULL OR optionPrice = 0 THEN 0.0
              ELSE (greatest(optionPrice, coalesce(hi, optionPrice)) - optionPrice)
                   / optionPrice * 100.0 END AS profit_pct,
         CASE WHEN optionPrice IS NULL OR optionPrice = 0 THEN 0.0
              ELSE (least(optionPrice, coalesce(lo, optionPrice)) - optionPrice)
                   / optionPrice * 100.0 END AS loss_pct
  FROM lfut WHERE n_future = 39)"""


def _labels(hours: int) -> str:
    return f"WITH {_AS_OF},\n{_DISTINCT},{_LABEL_SLICE.format(hours=hours)}\n"


# A lookback that covers every stored row.
_ALL_HOURS = 24 * 366 * 50

LOOKBACK = f"""WITH {_AS_OF}
SELECT quote_id, intervalTimestamp FROM option_quotes, run_at
WHERE intervalTimestamp BETWEEN as_of - INTERVAL 96 HOUR AND as_of"""

MARKET_HOURS = f"""WITH {_DISTINCT}
SELECT quote_id, {_in_market('intervalTimestamp')} AS in_market FROM dq"""

KNOWN_TICKERS = f"""
SELECT quote_id, list_position({_TICKERS}, underlyingSymbol)::BIGINT AS ticker_code
FROM option_quotes WHERE list_position({_TICKERS}, underlyingSymbol) IS NOT NULL"""

DROP_REPLAYS = """
SELECT quote_id, any_value(captured_at) AS captured_at, count(*) AS n_copies
FROM option_quotes GROUP BY quote_id"""

BUCKET_CONFLICTS = f"""WITH {_DISTINCT}
SELECT {_KEY}, intervalTimestamp, count(*) AS n,
       min(captured_at) AS first_capture, max(captured_at) AS last_capture
FROM dq GROUP BY {_KEY}, intervalTimestamp HAVING count(*) > 1"""

DISTINCT_CONTRACTS = f"""WITH {_AS_OF}
SELECT DISTINCT {_KEY} FROM option_quotes, run_at
WHERE intervalTimestamp >= as_of - INTERVAL 96 HOUR"""

CONTRACTS_WITH_HISTORY = f"""WITH {_AS_OF}, {_DISTINCT}
SELECT {_KEY}, count(*) AS n_rows FROM dq, run_at
WHERE intervalTimestamp BETWEEN as_of - INTERVAL 96 HOUR AND as_of
GROUP BY {_KEY} HAVING count(*) >= 40"""

QUOTES_BY_IDS = f"""WITH {_DISTINCT}
SELECT quote_id, captured_at, optionPrice FROM dq
WHERE quote_id IN (SELECT quote_id FROM model_scores)"""

MARK_LABELED = f"""WITH {_DISTINCT}
SELECT quote_id, quote_id IN (SELECT quote_id FROM labeled_anchors) AS hasBeenLabeled FROM dq"""

ENCODE_CATEGORIES = f"""
SELECT DISTINCT underlyingSymbol, optionType,
       coalesce(list_position({_TICKERS}, underlyingSymbol), 0)::BIGINT AS ticker_code,
       coalesce(list_position(['CALL', 'PUT'], optionType), 0)::BIGINT AS type_code
FROM option_quotes"""

STAT_FEATURES = f"""WITH {_DISTINCT}
SELECT quote_id, {_STAT_LIST} AS "values"
FROM (SELECT *, {_STAT_INPUT} FROM dq)"""

MODEL_FEATURES = f"""WITH {_DISTINCT}
SELECT quote_id, {_MODEL_LIST} AS "values"
FROM (SELECT *, {_MODEL_INPUT} FROM dq)"""

FEATURE_MOMENTS = f"""WITH {_DISTINCT},
rows AS (
  SELECT underlyingSymbol, optionType, unnest({_STAT_STRUCTS}) AS f
  FROM (SELECT *, {_STAT_INPUT} FROM dq)
  WHERE NOT maskWhenTraining AND underlyingSymbol <> '' AND optionType <> '')
SELECT underlyingSymbol, optionType, f.feature AS feature, count(*) AS count,
       sum(f.value) AS sum, sum(f.value * f.value) AS sum_sq
FROM rows WHERE f.value IS NOT NULL AND NOT isnan(f.value)
GROUP BY underlyingSymbol, optionType, f.feature"""

FEATURE_STATS = f"""
SELECT underlyingSymbol, optionType, feature, sum / count AS mean,
       {_std('count', 'sum', 'sum_sq')} AS std
FROM moment_totals WHERE count > 0"""

MERGE_MOMENTS = f"""WITH batch AS ({FEATURE_MOMENTS})
SELECT underlyingSymbol, optionType, feature, sum(count)::BIGINT AS count,
       sum(sum) AS sum, sum(sum_sq) AS sum_sq
FROM (SELECT underlyingSymbol, optionType, feature, count, sum, sum_sq FROM moment_totals
      UNION ALL SELECT * FROM batch)
GROUP BY underlyingSymbol, optionType, feature"""

ATTACH_STATS = f"""WITH {_DISTINCT}, stats AS ({FEATURE_STATS})
SELECT dq.quote_id, stats.feature, stats.mean, stats.std
FROM dq JOIN stats ON dq.underlyingSymbol = stats.underlyingSymbol
                  AND dq.optionType = stats.optionType"""

RESET_STATS = """
SELECT underlyingSymbol, optionType, feature, count, sum, sum_sq FROM moment_totals WHERE false"""

POINT_IN_TIME_STATS = f"""WITH {_DISTINCT},{_PIT}
SELECT dq.quote_id, ps.feature, ps.n::BIGINT AS count, ps.mean, ps.std
FROM dq JOIN pit_stats ps USING (underlyingSymbol, optionType, captured_at)"""

NORMALIZE_FEATURES = f"""WITH {_DISTINCT},{_PIT}
SELECT dq.quote_id, norm.normalizedData FROM dq LEFT JOIN norm USING (quote_id)"""

UPSERT_FEATURES = f"""WITH {_DISTINCT},
wide AS (
  SELECT underlyingSymbol, optionType,
         {", ".join(f"max(CASE WHEN feature = '{n}' THEN count END) AS n{k + 1}, "
                    f"max(CASE WHEN feature = '{n}' THEN sum END) AS s{k + 1}, "
                    f"max(CASE WHEN feature = '{n}' THEN sum_sq END) AS q{k + 1}"
                    for k, (n, _) in enumerate(_STAT_FEATURES))}
  FROM moment_totals GROUP BY underlyingSymbol, optionType),
z AS (
  SELECT d.quote_id, d.mv, w.*
  FROM (SELECT quote_id, underlyingSymbol, optionType, {_MODEL_LIST} AS mv, h0
        FROM (SELECT *, {_MODEL_INPUT} FROM dq)) d
  LEFT JOIN wide w USING (underlyingSymbol, optionType))
SELECT quote_id,
       CASE WHEN greatest({", ".join(f"coalesce(n{k}, 0)" for k in range(1, 11))}) > 0 THEN [
         {", ".join(
             f"CASE WHEN coalesce(n{k}, 0) > 0 THEN CASE WHEN {_std(f'n{k}', f's{k}', f'q{k}')} = 0 "
             f"THEN 0.0::DOUBLE ELSE (mv[{k}] - s{k} / n{k}) / ({_std(f'n{k}', f's{k}', f'q{k}')}) END "
             f"ELSE mv[{k}] END" for k in range(1, 11))}, mv[11]] END AS normalizedData
FROM z"""

FEATURE_WINDOWS = _TRAINING + """
SELECT quote_id, vectors, masks FROM win WHERE rn >= 40"""

VALID_WINDOWS = _TRAINING + """
SELECT quote_id, 40::INT AS n_steps FROM win
WHERE rn >= 40 AND len(list_filter(vectors, lambda x: x IS NULL OR len(x) <> 11)) = 0"""

ELIGIBLE_EXAMPLES = _TRAINING + """
SELECT quote_id, len(list_filter(masks, lambda m: m = false))::INT AS n_unmasked FROM win
WHERE rn >= 40 AND len(list_filter(vectors, lambda x: x IS NULL OR len(x) <> 11)) = 0
  AND in_market AND optionPrice IS NOT NULL AND len(list_filter(masks, lambda m: m = false)) >= 1"""

UNLABELED_ANCHORS = _TRAINING + """
SELECT quote_id FROM anchors WHERE NOT labeled"""

BUILD_TRAINING_SET = _TRAINING + f"""
SELECT quote_id, {_KEY}, intervalTimestamp, ticker_embedding, option_type_embedding,
       time_series_data, masking_array, predicted_profit_percentage,
       predicted_loss_percentage, run_date
FROM examples"""

CLEAN_EXAMPLES = _TRAINING + """
SELECT quote_id, predicted_profit_percentage, predicted_loss_percentage FROM examples
WHERE len(list_filter(masking_array, lambda m: m)) = 0"""

DATASET_PROFILE = _TRAINING + """
SELECT count(*) AS total,
       count(*) FILTER (WHERE len(list_filter(masking_array, lambda m: m)) = 0) AS clean
FROM examples"""

APPLY_MASK = _TRAINING + """
SELECT quote_id,
       list_transform(list_zip(time_series_data, masking_array),
                      lambda z: CASE WHEN coalesce(z[2], false)
                                THEN [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]::DOUBLE[]
                                ELSE z[1] END) AS masked_series
FROM examples"""

EXPORT_CLEAN_SAMPLE = _TRAINING + """
SELECT quote_id, time_series_data, masking_array, predicted_profit_percentage,
       predicted_loss_percentage
FROM examples WHERE len(list_filter(masking_array, lambda m: m)) = 0
ORDER BY underlyingSymbol, expirationDate, strikePrice, optionType, intervalTimestamp, quote_id
LIMIT 1"""

TIME_SPLIT_EXAMPLES = _TRAINING + f""",
ranked AS (
  SELECT quote_id, rn,
         row_number() OVER (PARTITION BY {_KEY} ORDER BY intervalTimestamp, quote_id) AS k,
         count(*) OVER (PARTITION BY {_KEY}) AS n
  FROM examples),
marked AS (
  SELECT *, k > n - floor(0.2 * n) AS is_val FROM ranked),
firsts AS (
  SELECT *, min(CASE WHEN is_val THEN rn END) OVER (PARTITION BY {_KEY}) AS first_val
  FROM (SELECT m.*, e.underlyingSymbol, e.expirationDate, e.strikePrice, e.optionType
        FROM marked m JOIN examples e USING (quote_id)))
SELECT quote_id,
       CASE WHEN is_val THEN 'val'
            WHEN first_val IS NULL THEN 'train'
            WHEN rn <= first_val - 79 THEN 'train'
            ELSE 'gap' END AS split
FROM firsts"""

LABEL_EXCURSIONS = _labels(96) + f"""
SELECT quote_id, {_KEY}, intervalTimestamp, profit_pct, loss_pct FROM labels WHERE n_rows >= 40"""

FORWARD_EXTREMA = _labels(96) + """
SELECT quote_id, hi, lo FROM labels"""

EXCURSION_LABELS = _labels(96) + """
SELECT quote_id, profit_pct, loss_pct FROM labels"""

RELEVANCE = _labels(96) + """
SELECT quote_id, profit_pct / (abs(loss_pct) + 1e-6) AS relevance FROM labels WHERE n_rows >= 40"""

_SCORED = _labels(_ALL_HOURS) + """,
scores AS (SELECT DISTINCT * FROM score_history UNION ALL SELECT DISTINCT * FROM model_scores),
scored AS (
  SELECT s.*, l.profit_pct, l.loss_pct FROM scores s
  JOIN (SELECT * FROM labels WHERE n_rows >= 40) l USING (quote_id))"""

FORECAST_ERRORS = _SCORED + f""",
ok AS (
  SELECT
    count(*) FILTER (WHERE NOT {_isnan('predicted_profit')} AND NOT {_isnan('profit_pct')}) AS n_p,
    avg((predicted_profit - profit_pct) ** 2)
      FILTER (WHERE NOT {_isnan('predicted_profit')} AND NOT {_isnan('profit_pct')}) AS mse_p,
    count(*) FILTER (WHERE NOT {_isnan('predicted_loss')} AND NOT {_isnan('loss_pct')}) AS n_l,
    avg((predicted_loss - loss_pct) ** 2)
      FILTER (WHERE NOT {_isnan('predicted_loss')} AND NOT {_isnan('loss_pct')}) AS mse_l
  FROM scored)
SELECT 'profit' AS target, n_p AS n, mse_p AS mse, sqrt(mse_p) AS rmse FROM ok
UNION ALL SELECT 'loss', n_l, mse_l, sqrt(mse_l) FROM ok
UNION ALL SELECT 'total', n_p + n_l, mse_p + mse_l, NULL::DOUBLE FROM ok"""

RANKING_NDCG = _SCORED + f""",
cand AS (
  SELECT cycle_id, quote_id, score_id, ranking_score,
         ln(1 + greatest(profit_pct / (abs(loss_pct) + 1e-6), 0.0)) AS gain
  FROM scored WHERE ranking_score IS NOT NULL AND NOT {_isnan('ranking_score')}),
ranks AS (
  SELECT *, row_number() OVER (PARTITION BY cycle_id ORDER BY ranking_score DESC, quote_id, score_id) AS r,
         row_number() OVER (PARTITION BY cycle_id ORDER BY gain DESC, quote_id, score_id) AS ir
  FROM cand)
SELECT cycle_id, count(*) AS n,
       CASE WHEN sum(gain / log2(ir + 1)) > 0
            THEN sum(gain / log2(r + 1)) / sum(gain / log2(ir + 1)) END AS ndcg
FROM ranks GROUP BY cycle_id"""

_RANKED = f"""
scores AS (SELECT DISTINCT * FROM model_scores),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY cycle_id
           ORDER BY CASE WHEN {_isnan('ranking_score')} THEN NULL ELSE ranking_score END DESC NULLS LAST,
                    {_KEY}, quote_id)::INT AS rank
  FROM scores)"""

RANK_RECOMMENDATIONS = f"""WITH {_RANKED}
SELECT cycle_id, rank, quote_id, ranking_score, predicted_profit, predicted_loss FROM ranked"""

TOP_PICK = f"""WITH {_DISTINCT}, {_RANKED}
SELECT r.cycle_id, r.cycle_time AS recommendation_time, dq.optionPrice AS entry_price,
       r.underlyingSymbol, r.expirationDate, r.strikePrice, r.optionType, NULL::DOUBLE AS result
FROM ranked r LEFT JOIN dq USING (quote_id) WHERE r.rank = 1"""

_LATEST = f"""
keys AS (SELECT DISTINCT {_KEY} FROM paper_picks),
latest AS (
  SELECT * FROM (
    SELECT q.{_KEY.replace(', ', ', q.')}, q.quote_id, q.optionPrice,
           row_number() OVER (PARTITION BY q.{_KEY.replace(', ', ', q.')}
                              ORDER BY q.intervalTimestamp DESC, q.captured_at DESC,
                                       q.quote_id DESC) AS r
    FROM option_quotes q JOIN keys USING ({_KEY}), run_at
    WHERE q.intervalTimestamp <= as_of)
  WHERE r = 1)"""

LATEST_QUOTE = f"""WITH {_AS_OF}, {_LATEST}
SELECT {_KEY}, quote_id, optionPrice FROM latest"""

_MARKED = f"""WITH {_AS_OF}, {_LATEST},
marked AS (
  SELECT p.pick_id, p.recommendation_time, p.entry_price, p.{_KEY.replace(', ', ', p.')},
         l.optionPrice AS latest_price, p.result AS old_result,
         (p.recommendation_time BETWEEN as_of - INTERVAL 4 HOUR AND as_of
          AND p.entry_price > 0 AND l.optionPrice IS NOT NULL) AS eligible
  FROM paper_picks p LEFT JOIN latest l USING ({_KEY}), run_at)"""

MARK_OPEN_PICKS = _MARKED + f"""
SELECT pick_id, recommendation_time, entry_price, {_KEY}, latest_price,
       CASE WHEN eligible THEN (latest_price - entry_price) / entry_price * 100.0
            ELSE old_result END AS result
FROM marked"""

MARK_TO_MARKET = _MARKED + """
SELECT pick_id, (latest_price - entry_price) / entry_price * 100.0 AS result
FROM marked WHERE eligible"""

TRACK_PICKS = f"""WITH cycles AS (SELECT DISTINCT intervalTimestamp AS cycle FROM option_quotes),
due AS (
  SELECT p.*, c.cycle FROM paper_picks p JOIN cycles c
    ON c.cycle BETWEEN p.recommendation_time AND p.recommendation_time + INTERVAL 4 HOUR
  WHERE p.entry_price > 0 AND NOT {_isnan('p.entry_price')}),
latest AS (
  SELECT d.pick_id, d.cycle, d.entry_price,
         arg_max(struct_pack(price := q.optionPrice), (q.intervalTimestamp, q.captured_at, q.quote_id)).price AS price
  FROM due d JOIN option_quotes q USING ({_KEY}) WHERE q.intervalTimestamp <= d.cycle GROUP BY ALL),
marks AS (
  SELECT pick_id, cycle, (price - entry_price) / entry_price * 100 AS mark
  FROM latest WHERE price IS NOT NULL AND NOT {_isnan('price')}),
tracked AS (
  SELECT pick_id, count(*) AS marks, min(cycle) AS first_marked, max(cycle) AS last_marked,
         max(mark) AS best, min(mark) AS worst, arg_max(mark, cycle) AS result
  FROM marks GROUP BY pick_id)
SELECT p.pick_id, coalesce(t.marks, 0) AS marks, first_marked, last_marked, best, worst,
       coalesce(t.result, p.result) AS result
FROM paper_picks p LEFT JOIN tracked t USING (pick_id)"""

BACKTEST_RANKING = f"""WITH {_DISTINCT},
{_RANKED.replace('model_scores', 'score_history')},
timed AS (SELECT * EXCLUDE (cycle_time), max(cycle_time) OVER (PARTITION BY cycle_id) AS cycle_time FROM ranked),
exits AS (
  SELECT r.score_id, arg_max(struct_pack(price := q.optionPrice), (q.intervalTimestamp, q.captured_at, q.quote_id)).price AS price
  FROM timed r JOIN option_quotes q USING ({_KEY})
  WHERE q.intervalTimestamp <= r.cycle_time + INTERVAL 4 HOUR GROUP BY r.score_id),
outcomes AS (
  SELECT r.*, CASE WHEN dq.optionPrice > 0 AND NOT {_isnan('dq.optionPrice')} AND NOT {_isnan('e.price')}
                   THEN (e.price - dq.optionPrice) / dq.optionPrice * 100 END AS outcome
  FROM timed r LEFT JOIN dq USING (quote_id) LEFT JOIN exits e USING (score_id)),
cycles AS (
  SELECT cycle_id, cycle_time, count(*) AS candidates, max(quote_id) FILTER (rank = 1) AS quote_id,
         max(outcome) FILTER (rank = 1) AS pick_result, avg(outcome) AS mean_result
  FROM outcomes GROUP BY ALL)
SELECT *, coalesce(sum(pick_result) OVER (ORDER BY cycle_time, cycle_id), 0) AS total_result FROM cycles"""

FEATURE_DRIFT = f"""WITH {_DISTINCT},{_PIT}
SELECT CAST(dq.captured_at AS DATE) AS day, dq.underlyingSymbol, dq.optionType, p.feature,
       count(*) AS n, avg(z.z) AS mean, stddev_pop(z.z) AS std, min(z.z) AS lowest, max(z.z) AS highest
FROM dq JOIN zrows z USING (quote_id)
JOIN (SELECT DISTINCT idx, feature FROM pit) p USING (idx)
WHERE NOT dq.maskWhenTraining AND z.n > 0 AND z.z IS NOT NULL AND NOT {_isnan('z.z')}
GROUP BY ALL"""

SCAN_QUOTES = """
SELECT (row_number() OVER (ORDER BY intervalTimestamp ASC NULLS FIRST, quote_id ASC NULLS FIRST,
                                    captured_at ASC NULLS FIRST) - 1)::BIGINT AS pos,
       quote_id, intervalTimestamp
FROM option_quotes"""

CONTRACT_SERIES = f"""
WITH busiest AS (
  SELECT {_KEY} FROM option_quotes WHERE underlyingSymbol = 'NVDA'
  GROUP BY {_KEY} ORDER BY count(*) DESC, expirationDate, strikePrice, optionType LIMIT 1)
SELECT (row_number() OVER (ORDER BY intervalTimestamp, captured_at, quote_id) - 1)::BIGINT AS pos,
       quote_id, intervalTimestamp, optionPrice
FROM option_quotes JOIN busiest USING ({_KEY})"""

APPLY_RETENTION = f"""WITH {_AS_OF}
SELECT quote_id, intervalTimestamp, captured_at, optionPrice FROM option_quotes, run_at
WHERE intervalTimestamp >= as_of - INTERVAL 7 DAY"""

APPEND_QUOTES = f"""WITH {_DISTINCT}
SELECT quote_id, {_KEY}, intervalTimestamp, captured_at,
       CAST(timezone('UTC', intervalTimestamp) AS DATE) AS row_date
FROM dq"""

SCOPE_CHAIN = f"""
WITH near AS (
  SELECT quote_id, underlyingSymbol, captured_at, expirationDate, strikePrice, underlyingPrice
  FROM option_quotes
  WHERE expirationDate - CAST(timezone('UTC', captured_at) AS DATE) BETWEEN 0 AND 14)
SELECT quote_id, strike_rank FROM (
  SELECT quote_id, dense_rank() OVER (
           PARTITION BY underlyingSymbol, captured_at, expirationDate
           ORDER BY abs(strikePrice - underlyingPrice) ASC NULLS FIRST, strikePrice)::INT
           AS strike_rank
  FROM near)
WHERE strike_rank <= 10"""

INFERENCE_WINDOWS = f"""WITH {_AS_OF}, {_DISTINCT},
w AS (
  SELECT quote_id, captured_at, intervalTimestamp,
         lag(intervalTimestamp, 39) OVER ({_SERIES}) AS first_ts
  FROM dq)
SELECT quote_id, first_ts FROM w, run_at
WHERE captured_at > as_of - INTERVAL 5 MINUTE AND captured_at <= as_of
  AND first_ts IS NOT NULL AND first_ts >= intervalTimestamp - INTERVAL 4 HOUR"""

SNAP_INTERVAL = """
SELECT 'chain_payloads' AS source, payload_id AS id,
       to_timestamp(floor((epoch(captured_at) + 120) / 300) * 300) AS interval_ts
FROM chain_payloads
UNION ALL
SELECT 'market_sessions', fetch_id,
       to_timestamp(floor((epoch(fetched_at) + 120) / 300) * 300)
FROM market_sessions"""

_SESSIONS = """
raw AS (
  SELECT fetch_id, fetched_at,
         json_extract_string(body, '$.option.EQO.sessionHours.regularMarket[0].start') AS s,
         json_extract_string(body, '$.option.EQO.sessionHours.regularMarket[0].end') AS e,
         TRY_CAST(json_extract(body, '$.option.option.isOpen') AS BOOLEAN) AS is_open_flag
  FROM market_sessions),
sess AS (
  SELECT fetch_id, fetched_at,
         TRY_CAST(trim(s) AS TIMESTAMPTZ) AS start_ts, TRY_CAST(trim(e) AS TIMESTAMPTZ) AS end_ts,
         (s IS NOT NULL AND e IS NOT NULL) AS bounds_present, is_open_flag
  FROM raw)"""

READ_SESSIONS = f"""WITH {_SESSIONS}
SELECT fetch_id, fetched_at, start_ts, end_ts, bounds_present, is_open_flag FROM sess"""

SESSION_OPEN = f"""WITH {_SESSIONS}
SELECT fetch_id,
       CASE WHEN bounds_present
            THEN coalesce(start_ts <= fetched_at AND fetched_at < end_ts, false)
            ELSE coalesce(is_open_flag, false) END AS open
FROM sess"""

TO_UTC = """
WITH lists AS (
  SELECT fetch_id, json_extract(body, '$.option.EQO.sessionHours.regularMarket') AS rm
  FROM market_sessions),
els AS (
  SELECT fetch_id, rm, unnest(range(coalesce(json_array_length(rm), 0)::BIGINT)) AS pos
  FROM lists WHERE json_type(rm) = 'ARRAY'),
bounds AS (
  SELECT fetch_id, pos, 'start' AS bound, json_extract_string(rm, '$[' || pos || '].start') AS txt
  FROM els
  UNION ALL
  SELECT fetch_id, pos, 'end', json_extract_string(rm, '$[' || pos || '].end') FROM els)
SELECT fetch_id, pos::INT AS pos, bound, TRY_CAST(trim(txt) AS TIMESTAMPTZ) AS ts
FROM bounds WHERE txt IS NOT NULL"""


PACK_TENSORS = _TRAINING + """
SELECT quote_id,
       flatten(list_transform(list_zip(time_series_data, masking_array),
                              lambda z: CASE WHEN coalesce(z[2], false)
                                             THEN [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]::DOUBLE[]
                                             ELSE z[1] END))::FLOAT[] AS x,
       ticker_embedding::INT AS ticker, option_type_embedding::INT AS option_type,
       [predicted_profit_percentage, predicted_loss_percentage]::FLOAT[] AS y
FROM examples"""

WRITE_TRAINING_SET = _TRAINING + """
SELECT run_date, count(*) AS examples FROM examples GROUP BY run_date"""

# Inference windows with vectors: every replay-free quote's last 40 rows when
# they span at most four hours, each step's vector from point-in-time statistics.
_SCORABLE = f"""WITH {_AS_OF},
{_DISTINCT},{_PIT},
w AS (
  SELECT dq.*, lag(dq.intervalTimestamp, 39) OVER s AS first_ts,
         list(norm.normalizedData) OVER (s ROWS BETWEEN 39 PRECEDING AND CURRENT ROW) AS vecs
  FROM dq JOIN norm USING (quote_id)
  WINDOW s AS ({_SERIES})),
scorable AS (
  SELECT * FROM w
  WHERE first_ts IS NOT NULL AND first_ts >= intervalTimestamp - INTERVAL 4 HOUR
    AND len(list_filter(vecs, lambda x: x IS NULL OR len(x) <> 11)) = 0)"""

INFERENCE_VECTORS = _SCORABLE + """
SELECT quote_id, vecs AS time_series_data, underlyingSymbol AS ticker, optionType AS option_type,
       {'description': overallDescription, 'delta': delta, 'strikePrice': strikePrice,
        'hoursToExpiration': hoursToExpiration, 'current_price': optionPrice,
        'underlyingSymbol': underlyingSymbol, 'expirationDate': expirationDate,
        'optionType': optionType} AS raw_features
FROM scorable, run_at
WHERE captured_at > as_of - INTERVAL 5 MINUTE AND captured_at <= as_of"""

SELECT_EVAL_BATCH = _SCORABLE + """,
pool AS (
  SELECT DISTINCT quote_id, captured_at FROM option_quotes, run_at
  WHERE captured_at BETWEEN as_of - INTERVAL 48 HOUR AND as_of AND NOT maskWhenTraining
    AND quote_id NOT IN (SELECT quote_id FROM labeled_anchors)
  ORDER BY captured_at, quote_id LIMIT 500),
kept AS (
  SELECT pool.quote_id, pool.captured_at FROM pool
  WHERE pool.quote_id IN (SELECT quote_id FROM scorable)
  ORDER BY pool.captured_at, pool.quote_id LIMIT 15)
SELECT (row_number() OVER (ORDER BY captured_at, quote_id) - 1)::INT AS pos, quote_id
FROM kept WHERE (SELECT count(*) FROM kept) = 15"""


# ----------------------------------------------------------- chain payloads

def _leaf_checks(obj: str, fields: dict[str, list[str]]) -> tuple[str, str]:
    """SQL (all present, all castable) over the declared leaves of JSON ``obj``."""
    def txt(name: str) -> str:
        return f"json_extract_string({obj}, '$.\"{name}\"')"

    present, castable = [], []
    for kind, names in fields.items():
        for name in names:
            present.append(f"{txt(name)} IS NOT NULL")
            if kind == "double":
                castable.append(f"({txt(name)} IS NULL OR TRY_CAST({txt(name)} AS DOUBLE) IS NOT NULL)")
            elif kind == "bigint":
                d = f"TRY_CAST({txt(name)} AS DOUBLE)"
                castable.append(f"({txt(name)} IS NULL OR TRY_CAST({txt(name)} AS BIGINT) IS NOT NULL "
                                f"OR coalesce({d} = floor({d}) AND NOT isnan({d}), false))")
            elif kind == "boolean":
                castable.append(f"({txt(name)} IS NULL OR TRY_CAST({txt(name)} AS BOOLEAN) IS NOT NULL)")
    return " AND ".join(present), " AND ".join(castable) if castable else "true"


def _chain_sql() -> str:
    from chainline.schemas import CHAIN_FIELDS, DELIVERABLE_FIELDS, OPTION_FIELDS, UNDERLYING_FIELDS

    c_present, c_cast = _leaf_checks("pbody", CHAIN_FIELDS)
    u_present, u_cast = _leaf_checks("json_extract(pbody, '$.underlying')", UNDERLYING_FIELDS)
    o_present, o_cast = _leaf_checks("opt", OPTION_FIELDS)
    d_present, d_cast = _leaf_checks("d", DELIVERABLE_FIELDS)
    maps = "'\"MAP(VARCHAR, MAP(VARCHAR, JSON[]))\"'"
    return f"""
p AS (
  SELECT payload_id, symbol, captured_at, parsed,
         CASE WHEN parsed THEN body END AS pbody
  FROM (SELECT *, coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END)
                           = 'OBJECT', false) AS parsed
        FROM chain_payloads)),
sides AS (
  SELECT payload_id, captured_at, 'CALL' AS side,
         json_transform(json_extract(pbody, '$.callExpDateMap'), {maps}) AS m FROM p WHERE parsed
  UNION ALL
  SELECT payload_id, captured_at, 'PUT',
         json_transform(json_extract(pbody, '$.putExpDateMap'), {maps}) FROM p WHERE parsed),
expiries AS (
  SELECT payload_id, captured_at, side, unnest(map_entries(m)) AS e FROM sides),
strikes AS (
  SELECT payload_id, captured_at, side, e.key AS expiry_key, unnest(map_entries(e.value)) AS s
  FROM expiries),
opts AS (
  SELECT payload_id, captured_at, side, expiry_key, s.key AS strike_key,
         unnest(coalesce(s.value, [NULL::JSON])) AS opt
  FROM strikes),
opt_checks AS (
  SELECT payload_id,
         bool_and(coalesce(opt IS NOT NULL AND {o_present}
                           AND json_extract(opt, '$.optionDeliverablesList') IS NOT NULL
                           AND json_type(json_extract(opt, '$.optionDeliverablesList')) <> 'NULL'
                           AND coalesce(list_bool_and(list_transform(
                                 json_extract(opt, '$.optionDeliverablesList[*]'),
                                 lambda d: {d_present})), true), false)) AS opts_present,
         bool_and(coalesce({o_cast}
                           AND coalesce(list_bool_and(list_transform(
                                 json_extract(opt, '$.optionDeliverablesList[*]'),
                                 lambda d: {d_cast})), true), false)) AS opts_cast
  FROM opts GROUP BY payload_id),
checked AS (
  SELECT p.payload_id, p.symbol, p.captured_at, p.parsed,
         CASE WHEN NOT p.parsed THEN 'unparsed'
              WHEN NOT coalesce({c_present}
                                AND json_type(json_extract(pbody, '$.underlying')) = 'OBJECT'
                                AND {u_present}
                                AND json_type(json_extract(pbody, '$.callExpDateMap')) = 'OBJECT'
                                AND json_type(json_extract(pbody, '$.putExpDateMap')) = 'OBJECT'
                                AND coalesce(o.opts_present, true), false) THEN 'missing_field'
              WHEN NOT coalesce({c_cast} AND {u_cast} AND coalesce(o.opts_cast, true), false)
                   THEN 'bad_type'
         END AS reason
  FROM p LEFT JOIN opt_checks o USING (payload_id)),
flat AS (
  SELECT o.payload_id, o.captured_at, o.side, o.expiry_key, o.strike_key,
         TRY_CAST(try_strptime(split_part(o.expiry_key, ':', 1), '%Y-%m-%d') AS DATE)
           AS expirationDate,
         json_extract_string(o.opt, '$.symbol') AS option_symbol, o.opt
  FROM opts o JOIN checked c USING (payload_id)
  WHERE c.reason IS NULL)"""


_CHAINS = _chain_sql()

VALIDATE_CHAINS = f"""WITH {_CHAINS}
SELECT payload_id, reason IS NULL AS valid, reason FROM checked"""

QUARANTINE_SUMMARY = f"""WITH {_CHAINS}
SELECT symbol, reason, count(*) AS n FROM checked WHERE reason IS NOT NULL GROUP BY symbol, reason"""

FLATTEN_CHAIN = f"""WITH {_CHAINS}
SELECT payload_id, side, expiry_key, strike_key, expirationDate, option_symbol
FROM flat WHERE expirationDate IS NOT NULL"""

UNION_SIDES = f"""WITH {_CHAINS}
SELECT payload_id, side, count(*) AS n FROM flat WHERE expirationDate IS NOT NULL
GROUP BY payload_id, side"""

HOURS_TO_EXPIRY = f"""WITH {_CHAINS}
SELECT DISTINCT payload_id, expiry_key,
       round_even((epoch(timezone('America/Chicago', expirationDate + TIME '15:00:00'))
                   - epoch(captured_at)) / 3600.0, 0)::BIGINT AS hours
FROM flat WHERE expirationDate IS NOT NULL"""

PARSE_EXPIRY = f"""WITH {_CHAINS}
SELECT DISTINCT e.key AS expiry_key,
       TRY_CAST(try_strptime(split_part(e.key, ':', 1), '%Y-%m-%d') AS DATE) AS expirationDate
FROM expiries"""

READ_CHAINS = f"""WITH {_CHAINS},
counts AS (
  SELECT payload_id, count(opt) AS n FROM (
    SELECT payload_id, unnest(s.value) AS opt FROM strikes)
  GROUP BY payload_id)
SELECT p.payload_id, p.captured_at, p.parsed,
       json_extract_string(pbody, '$.symbol') AS symbol_in_body,
       TRY_CAST(json_extract_string(pbody, '$.underlyingPrice') AS DOUBLE) AS underlying_price,
       len(json_keys(json_extract(pbody, '$.callExpDateMap')))::INT AS n_call_expiries,
       len(json_keys(json_extract(pbody, '$.putExpDateMap')))::INT AS n_put_expiries,
       CASE WHEN p.parsed THEN coalesce(c.n, 0) END::INT AS n_options
FROM p LEFT JOIN counts c USING (payload_id)"""

def _to_long(text: str) -> str:
    """Integer text, or numeric text that is integral ("3.0" reads as 3)."""
    d = f"TRY_CAST({text} AS DOUBLE)"
    return (f"coalesce(TRY_CAST({text} AS BIGINT), "
            f"CASE WHEN {d} = floor({d}) AND NOT isnan({d}) THEN {d}::BIGINT END)")


# Stored quote rows of the valid payloads: one per quote id, the id a hash of
# (contract, capture time), masked unless the latest session fetch at or
# before the capture said open.
_PROJECTED = f"""WITH {_CHAINS},
{_SESSIONS},
opens AS (
  SELECT fetched_at,
         CASE WHEN bounds_present
              THEN coalesce(start_ts <= fetched_at AND fetched_at < end_ts, false)
              ELSE coalesce(is_open_flag, false) END AS open
  FROM sess),
rows AS (
  SELECT f.captured_at,
         json_extract_string(p.pbody, '$.symbol') AS underlyingSymbol,
         f.expirationDate,
         TRY_CAST(json_extract_string(f.opt, '$.strikePrice') AS DOUBLE) AS strikePrice,
         json_extract_string(f.opt, '$.putCall') AS optionType,
         to_timestamp(floor((epoch(f.captured_at) + 120) / 300) * 300) AS intervalTimestamp,
         TRY_CAST(json_extract_string(f.opt, '$.mark') AS DOUBLE) * 100.0 AS optionPrice,
         {_to_long("json_extract_string(f.opt, '$.totalVolume')")} AS volume,
         round_even((epoch(timezone('America/Chicago', f.expirationDate + TIME '15:00:00'))
                     - epoch(f.captured_at)) / 3600.0, 0)::BIGINT AS hoursToExpiration,
         TRY_CAST(json_extract_string(p.pbody, '$.underlyingPrice') AS DOUBLE) AS underlyingPrice,
         {_to_long("json_extract_string(p.pbody, '$.underlying.totalVolume')")} AS underlyingVolume,
         TRY_CAST(json_extract_string(f.opt, '$.intrinsicValue') AS DOUBLE) AS intrinsicValue,
         TRY_CAST(json_extract_string(f.opt, '$.extrinsicValue') AS DOUBLE) AS extrinsicValue,
         TRY_CAST(json_extract_string(f.opt, '$.volatility') AS DOUBLE) AS impliedVolatility,
         TRY_CAST(json_extract_string(f.opt, '$.theta') AS DOUBLE) AS theta,
         TRY_CAST(json_extract_string(f.opt, '$.vega') AS DOUBLE) AS vega,
         TRY_CAST(json_extract_string(f.opt, '$.gamma') AS DOUBLE) AS gamma
  FROM flat f JOIN p USING (payload_id) WHERE f.expirationDate IS NOT NULL),
ided AS (
  SELECT *, substr(sha256(concat_ws('|', underlyingSymbol, strftime(expirationDate, '%Y-%m-%d'),
                                    printf('%.6f', strikePrice), optionType,
                                    epoch_us(captured_at)::VARCHAR)), 1, 32) AS quote_id
  FROM rows),
masked AS (
  SELECT i.*, NOT coalesce(o.open, false) AS maskWhenTraining
  FROM ided i ASOF LEFT JOIN opens o ON i.captured_at >= o.fetched_at),
projected AS (SELECT DISTINCT ON (quote_id) * FROM masked)"""

PROJECT_QUOTE = _PROJECTED + f"""
SELECT quote_id, {_KEY}, intervalTimestamp, optionPrice, volume, hoursToExpiration,
       underlyingPrice, underlyingVolume, maskWhenTraining
FROM masked"""

STREAM_QUOTES = _PROJECTED + f"""
SELECT quote_id, {_KEY}, intervalTimestamp, captured_at, optionPrice, maskWhenTraining
FROM projected"""

# Ingested quotes with the vector their capture allowed: stored moments plus the
# open quotes of these payloads captured up to each one.
_INGESTED = _PROJECTED + f""",
dq AS (SELECT * FROM projected),{_PIT}"""

INGEST_SNAPSHOTS = _INGESTED + f"""
SELECT dq.quote_id, {", ".join("dq." + k for k in _KEY.split(", "))}, dq.intervalTimestamp,
       dq.captured_at, dq.optionPrice, dq.hoursToExpiration, dq.maskWhenTraining,
       norm.normalizedData, false AS hasBeenLabeled
FROM dq LEFT JOIN norm USING (quote_id)"""

STREAM_NORMALIZE = _INGESTED + """
SELECT dq.quote_id, norm.normalizedData FROM dq LEFT JOIN norm USING (quote_id)"""

_CHAIN_STATEMENTS = {
    "validate_chains": VALIDATE_CHAINS,
    "quarantine_summary": QUARANTINE_SUMMARY,
    "flatten_chain": FLATTEN_CHAIN,
    "union_sides": UNION_SIDES,
    "hours_to_expiry": HOURS_TO_EXPIRY,
    "parse_expiry": PARSE_EXPIRY,
    "read_chains": READ_CHAINS,
    "project_quote": PROJECT_QUOTE,
    "stream_quotes": STREAM_QUOTES,
    "ingest_snapshots": INGEST_SNAPSHOTS,
    "stream_normalize": STREAM_NORMALIZE,
}


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for every job with an exact statement."""
    return {
        "lookback": LOOKBACK,
        "market_hours": MARKET_HOURS,
        "known_tickers": KNOWN_TICKERS,
        "drop_replays": DROP_REPLAYS,
        "bucket_conflicts": BUCKET_CONFLICTS,
        "distinct_contracts": DISTINCT_CONTRACTS,
        "contracts_with_history": CONTRACTS_WITH_HISTORY,
        "quotes_by_ids": QUOTES_BY_IDS,
        "mark_labeled": MARK_LABELED,
        "encode_categories": ENCODE_CATEGORIES,
        "stat_features": STAT_FEATURES,
        "model_features": MODEL_FEATURES,
        "feature_moments": FEATURE_MOMENTS,
        "feature_stats": FEATURE_STATS,
        "merge_moments": MERGE_MOMENTS,
        "attach_stats": ATTACH_STATS,
        "reset_stats": RESET_STATS,
        "point_in_time_stats": POINT_IN_TIME_STATS,
        "normalize_features": NORMALIZE_FEATURES,
        "upsert_features": UPSERT_FEATURES,
        "feature_windows": FEATURE_WINDOWS,
        "valid_windows": VALID_WINDOWS,
        "eligible_examples": ELIGIBLE_EXAMPLES,
        "unlabeled_anchors": UNLABELED_ANCHORS,
        "build_training_set": BUILD_TRAINING_SET,
        "clean_examples": CLEAN_EXAMPLES,
        "dataset_profile": DATASET_PROFILE,
        "apply_mask": APPLY_MASK,
        "export_clean_sample": EXPORT_CLEAN_SAMPLE,
        "time_split_examples": TIME_SPLIT_EXAMPLES,
        "label_excursions": LABEL_EXCURSIONS,
        "forward_extrema": FORWARD_EXTREMA,
        "excursion_labels": EXCURSION_LABELS,
        "relevance": RELEVANCE,
        "forecast_errors": FORECAST_ERRORS,
        "ranking_ndcg": RANKING_NDCG,
        "rank_recommendations": RANK_RECOMMENDATIONS,
        "top_pick": TOP_PICK,
        "latest_quote": LATEST_QUOTE,
        "mark_open_picks": MARK_OPEN_PICKS,
        "mark_to_market": MARK_TO_MARKET,
        "track_picks": TRACK_PICKS,
        "backtest_ranking": BACKTEST_RANKING,
        "feature_drift": FEATURE_DRIFT,
        "scan_quotes": SCAN_QUOTES,
        "contract_series": CONTRACT_SERIES,
        "apply_retention": APPLY_RETENTION,
        "append_quotes": APPEND_QUOTES,
        "scope_chain": SCOPE_CHAIN,
        "inference_windows": INFERENCE_WINDOWS,
        "snap_interval": SNAP_INTERVAL,
        "read_sessions": READ_SESSIONS,
        "session_open": SESSION_OPEN,
        "to_utc": TO_UTC,
        "pack_tensors": PACK_TENSORS,
        "write_training_set": WRITE_TRAINING_SET,
        "inference_vectors": INFERENCE_VECTORS,
        "select_eval_batch": SELECT_EVAL_BATCH,
        **_CHAIN_STATEMENTS,
    }
