"""Picks are marked until they are four hours old, whether their cycles come at once or in parts."""

from __future__ import annotations

from chainline.operators import ranking
from chainline.operators.quotes import drop_replays

CONTRACT = ["'NVDA' AS underlyingSymbol", "DATE'2026-11-20' AS expirationDate", "100.0D AS strikePrice", "'CALL' AS optionType"]


def test_only_picked_quotes_are_searched_for_replays(spark, monkeypatch):
    """Made-up scores of one cycle; the best quote is stored twice, among quotes that nobody picked."""
    scores = spark.range(3).selectExpr("1L cycle_id", "TIMESTAMP'2026-03-02 15:00:00' cycle_time", "CONCAT('q', id) quote_id",
                                       "CAST(id AS DOUBLE) ranking_score", *CONTRACT)
    quotes = spark.range(40).selectExpr("CONCAT('q', id DIV 2) quote_id", "CAST(id DIV 2 AS DOUBLE) optionPrice",
                                        "TIMESTAMP'2026-03-02 15:00:00' captured_at")
    searched = []
    monkeypatch.setattr(ranking, "drop_replays", lambda rows: searched.append(rows.count()) or drop_replays(rows))
    assert [row.entry_price for row in ranking.top_pick(scores, quotes).collect()] == [2.0]
    assert searched == [2]
