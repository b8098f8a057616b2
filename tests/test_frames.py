"""Frame helpers on small rows built here."""

from __future__ import annotations

from latelens.operators import frames


def test_join_with_suffixes_keeps_both_keys(spark):
    left = spark.createDataFrame([("a", "pt", 1)], "name string, cat string, v long")
    right = spark.createDataFrame([("pt", "en", 2)], "name string, english string, v long")
    out = frames.join_with_suffixes(left, right, "cat", "name")
    assert out.columns == ["name_x", "cat", "v_x", "name_y", "english", "v_y"]
    assert out.first().english == "en"
