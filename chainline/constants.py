"""Fixed values the pipeline's results depend on.

They are stated once here so every operator, test and model agrees on them.
"""

from __future__ import annotations

# Ticker vocabulary, in code order: MSFT is 1 ... TSLA is 7; anything else is 0.
TICKERS = ["MSFT", "NVDA", "AMZN", "META", "AAPL", "GOOGL", "TSLA"]
# Option-type vocabulary, in code order: CALL is 1, PUT is 2; anything else is 0.
OPTION_TYPES = ["CALL", "PUT"]

# Small constant added to divisors and used as the default for missing prices.
EPS = 1e-6

# Contract key: one time series per listed option.
CONTRACT_KEY = ["underlyingSymbol", "expirationDate", "strikePrice", "optionType"]
# Total order of a contract's rows; two polls in one bucket are kept apart.
SERIES_ORDER = ["intervalTimestamp", "captured_at", "quote_id"]

# Window and label lengths, counted in rows.
WINDOW_STEPS = 40
LABEL_HORIZON = 39
FEATURE_COUNT = 11

# Time parameters.
LOOKBACK_HOURS = 96
INFERENCE_LOOKBACK_HOURS = 4
MARK_LOOKBACK_HOURS = 4
RETENTION_DAYS = 7
EVAL_LOOKBACK_HOURS = 48
HOURS_SCALE = 336.0  # hours to expiry are divided by two weeks of hours

# The fixed trading clock used for anchors and labels (holidays ignored).
MARKET_ZONE = "America/Chicago"
MARKET_OPEN_MINUTE = 8 * 60 + 30   # 08:30 local
MARKET_CLOSE_MINUTE = 15 * 60      # 15:00 local, exclusive
EXPIRY_HOUR_LOCAL = 15             # options expire at 15:00 local time

# The ten features fed to the running statistics, in vector order.
STAT_FEATURES = [
    "optionPriceRatioToUnderlying",
    "optionPriceRatioToIntrinsicValue",
    "optionPriceRatioToExtrinsicValue",
    "strikePriceRatioToUnderlying",
    "strikePriceRatioToOptionPrice",
    "volatility",
    "theta",
    "vega",
    "gamma",
    "log10Volume",
]

# Variance below this fraction of mean squared is rounding residue, not spread.
VARIANCE_RESIDUE = 1e-12
