"""Edge cases of parsing, storage and time zones, with results worked out by hand."""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from chainline.catalog import read_table
from chainline.operators.embeddings import embed_categories
from chainline.operators.quotes import max_captured_at
from chainline.sources import tables


def test_storing_nothing_and_updating_nothing(spark, small_root, tmp_path):
    quotes = (read_table(spark, small_root, "option_quotes").limit(20)
              .withColumn("normalizedData", F.lit(None).cast("array<double>")))
    table = str(tmp_path / "quotes")
    assert tables.append_quotes(quotes.where("false"), table).count() == 0
    stored = tables.append_quotes(quotes, table).count()
    assert stored > 0 and tables.append_quotes(quotes, table).count() == stored
    unknown = spark.createDataFrame([("no such id", [1.0])], "quote_id string, normalizedData array<double>")
    after = tables.upsert_features(table, unknown)
    assert after.count() == stored and after.where("normalizedData IS NOT NULL").count() == 0


def test_a_repeated_code_has_no_single_vector(spark, small_root):
    quotes = read_table(spark, small_root, "option_quotes").select("quote_id", "underlyingSymbol", "optionType")
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (1, [3.0])], "code long, vector array<double>")
    with pytest.raises(ValueError, match="code 1"):
        embed_categories(quotes, vectors, vectors)
