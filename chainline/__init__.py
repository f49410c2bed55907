"""chainline: an options-market feature, labelling and ranking pipeline on Spark.

The library turns landed option-chain snapshots into 5-minute quote rows, stamps
each quote with a feature vector scaled by the statistics it could see at its
capture time, cuts contract histories into labelled 40-step training windows,
fits and applies forecasting and ranking models, and marks the top picks to
market.  Every operator is a ``DataFrame -> DataFrame`` function so batch and
streaming share one code path.
"""

__all__ = ["constants", "schemas", "session"]
