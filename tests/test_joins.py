"""Tests for join correctness with skewed join keys."""

from __future__ import annotations

import pytest

from ledgerhound.operators.joins import salted_join
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(3_000).selectExpr(
        "id", "array(7, NULL, id, 8)[id % 4] AS key"
    )
    lookup_df = spark.range(1, 100, 2).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], ["id"], how),
        skewed_df.join(lookup_df, "key", how),
    )
