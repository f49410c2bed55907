"""Declared schemas at every boundary: chain payloads, sessions and stored tables.

Chain payloads are parsed with text leaves, so a number sent as text and a
number in a text field both survive parsing; each leaf is then cast to its
declared type, and validation checks that cast.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, B = "string", "double", "bigint", "boolean"

# Option object: 52 fields, by declared type.
OPTION_FIELDS = {
    S: ["bidAskSize", "deliverableNote", "description", "exchangeName", "exerciseType",
        "expirationDate", "expirationType", "optionRoot", "putCall", "settlementType", "symbol"],
    D: ["ask", "bid", "closePrice", "delta", "extrinsicValue", "gamma", "high52Week",
        "highPrice", "intrinsicValue", "last", "low52Week", "lowPrice", "mark", "markChange",
        "markPercentChange", "multiplier", "netChange", "openPrice", "percentChange", "rho",
        "strikePrice", "theoreticalOptionValue", "theoreticalVolatility", "theta", "timeValue",
        "vega", "volatility"],
    L: ["askSize", "bidSize", "daysToExpiration", "lastSize", "lastTradingDay", "openInterest",
        "quoteTimeInLong", "totalVolume", "tradeTimeInLong"],
    B: ["inTheMoney", "mini", "nonStandard", "pennyPilot"],
}
# Underlying quote: 23 fields.
UNDERLYING_FIELDS = {
    S: ["description", "exchangeName", "symbol"],
    D: ["ask", "bid", "change", "close", "fiftyTwoWeekHigh", "fiftyTwoWeekLow", "highPrice",
        "last", "lowPrice", "mark", "markChange", "markPercentChange", "openPrice",
        "percentChange"],
    L: ["askSize", "bidSize", "quoteTime", "totalVolume", "tradeTime"],
    B: ["delayed"],
}
# Chain: 15 scalar fields plus underlying and the two expiry maps (18 in all).
CHAIN_FIELDS = {
    S: ["assetMainType", "assetSubType", "status", "strategy", "symbol"],
    D: ["daysToExpiration", "dividendYield", "interestRate", "interval", "underlyingPrice",
        "volatility"],
    L: ["numberOfContracts"],
    B: ["isChainTruncated", "isDelayed", "isIndex"],
}
# Deliverable: 3 fields.
DELIVERABLE_FIELDS = {S: ["assetType", "symbol"], D: ["deliverableUnits"], L: [], B: []}

CORRUPT = "_corrupt_record"


def field_types(fields: dict[str, list[str]]) -> list[tuple[str, str]]:
    return [(name, kind) for kind, names in fields.items() for name in names]


def _text_struct(fields: dict[str, list[str]], extra: list[T.StructField] | None = None) -> T.StructType:
    cols = [T.StructField(name, T.StringType()) for name, _ in field_types(fields)]
    return T.StructType(cols + (extra or []))


DELIVERABLE_TEXT = _text_struct(DELIVERABLE_FIELDS)
OPTION_TEXT = _text_struct(
    OPTION_FIELDS, [T.StructField("optionDeliverablesList", T.ArrayType(DELIVERABLE_TEXT))])
UNDERLYING_TEXT = _text_struct(UNDERLYING_FIELDS)
EXPIRY_MAP_TEXT = T.MapType(T.StringType(), T.MapType(T.StringType(), T.ArrayType(OPTION_TEXT)))
CHAIN_TEXT = _text_struct(CHAIN_FIELDS, [
    T.StructField("underlying", UNDERLYING_TEXT),
    T.StructField("callExpDateMap", EXPIRY_MAP_TEXT),
    T.StructField("putExpDateMap", EXPIRY_MAP_TEXT),
    T.StructField(CORRUPT, T.StringType()),
])

SESSION_BODY = T.StructType([
    T.StructField("option", T.StructType([
        T.StructField("EQO", T.StructType([
            T.StructField("sessionHours", T.StructType([
                T.StructField("regularMarket", T.ArrayType(T.StructType([
                    T.StructField("start", T.StringType()),
                    T.StructField("end", T.StringType())]))),
            ])),
        ])),
        T.StructField("option", T.StructType([T.StructField("isOpen", T.BooleanType())])),
    ])),
])

MOMENTS = T.StructType([
    T.StructField("underlyingSymbol", T.StringType()),
    T.StructField("optionType", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("sum", T.DoubleType()),
    T.StructField("sum_sq", T.DoubleType()),
])

# The stored quote row (22 fields plus id and capture time).
QUOTE_COLUMNS = [
    "quote_id", "underlyingSymbol", "expirationDate", "strikePrice", "optionType",
    "intervalTimestamp", "captured_at", "overallDescription", "optionPrice", "volume",
    "delta", "gamma", "theta", "vega", "intrinsicValue", "extrinsicValue",
    "impliedVolatility", "inTheMoney", "hoursToExpiration", "underlyingPrice",
    "underlyingVolume", "maskWhenTraining",
]
