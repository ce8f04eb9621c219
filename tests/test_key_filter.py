"""The bitmap filter keeps every row of the wanted keys and drops most others."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerqc.operators import key_filter


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_filter_loses_no_wanted_row(spark, kind, monkeypatch):
    monkeypatch.setattr(key_filter, "broadcast_if_small", lambda keys: keys)
    rows = spark.range(20_000).select((F.col("id") - 9_000).cast(kind).alias("k"), F.col("id").alias("value"))
    rows = rows.unionByName(spark.sql(f"SELECT CAST(NULL AS {kind}) AS k, -1L AS value"))
    keys = rows.filter("value % 10 = 3").select("k")
    kept = key_filter.probably_among(rows, keys, "k")
    assert kept.columns == ["k", "value"]
    assert kept.filter("value % 10 = 3").count() == 2_000
    assert kept.count() < 2_100
    assert key_filter.join_few_keys(rows, keys, "k").count() == 2_000
