import pytest
from pyspark.sql.functions import spark_partition_id

from flowlens.operators import joins
from flowlens.operators.joins import HotKeys, join_lookup
from tests.comparison import collect_sorted_rows


@pytest.fixture
def rows(spark, monkeypatch):
    """Return a skewed DataFrame where half of the rows have join key 0 and some have a null key."""
    monkeypatch.setattr(joins, "ROWS_PER_PART", 100)
    return spark.range(8000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 997, 5)) AS key", "id"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(900).selectExpr("id AS key", "-id AS note")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_spreads_hot_key_across_partitions_and_matches_plain_join(
    rows, lookup, uncoalesced, how
):
    hot_keys = HotKeys.of(rows, ["key"], "id")
    joined_df = hot_keys.join(rows, lookup, how)
    assert len(hot_keys.parts) == 1
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(lookup, "key", how)
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 8000 / 4
    )


def test_lookup_is_broadcast_only_within_row_limit(rows, lookup):
    for limit, is_broadcast in ((900, True), (899, False)):
        joined_df = join_lookup(rows, lookup, ["key"], "id", broadcast_rows=limit)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            rows.join(lookup, "key")
        )
        assert (
            "BroadcastHashJoin"
            in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == is_broadcast
