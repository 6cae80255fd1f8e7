import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from cohortlens.operators import tasks
from cohortlens.operators.frames import collect_summary
from cohortlens.operators.ordering import (
    with_row_number,
    rank_within_groups,
    with_running_totals,
    with_running_totals_by_value,
    top_n_per_group,
)
from tests.support import collect_sorted_rows, find_shuffle_exchanges


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where half the rows share a group key and a third share a score."""
    return spark.range(0, 3000, 1, 5).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 7) AS team",
        "if(id % 3 = 0, 50, hash(id) % 100) AS score",
    )


@pytest.fixture(scope="module")
def in_order(skewed) -> pd.DataFrame:
    return skewed.toPandas().sort_values(
        ["team", "score", "id"], ascending=[True, False, True]
    )


def test_running_totals_match_pandas_cumsum(skewed, in_order):
    totals_df = with_running_totals(
        skewed, ["team"], [desc("score"), "id"], {"upto": "score"}
    )
    actual = totals_df.toPandas().set_index("id").loc[in_order.id]
    assert list(actual.upto) == list(in_order.groupby("team").score.cumsum())
    assert list(actual.upto_total) == list(
        in_order.groupby("team").score.transform("sum")
    )


def test_running_totals_by_value_shuffle_input_once(skewed):
    input_df = skewed.selectExpr("team", "score", "nullif(id, 7) AS value")
    totals_df = with_running_totals_by_value(
        input_df, ["team"], "-value", {"upto": "score"}
    )
    assert not any(
        "rangepartitioning" in line for line in find_shuffle_exchanges(totals_df)
    )
    # One exchange shuffles the input; the other two shuffle only one summary row per bucket.
    assert len(find_shuffle_exchanges(totals_df)) == 3
    actual = totals_df.toPandas().sort_values(
        "value", ascending=False, na_position="first"
    )
    assert list(actual.upto) == list(actual.groupby("team").score.cumsum())


def test_ranking_adds_no_shuffle_after_sort(skewed, in_order):
    ranked_df = rank_within_groups(skewed, ["team"], [desc("score"), "id"], "place")
    assert not find_shuffle_exchanges(ranked_df)
    actual = ranked_df.toPandas().set_index("id").loc[in_order.id]
    assert list(actual.place - 1) == list(in_order.groupby("team").cumcount())
    assert list(actual.place_total) == list(
        in_order.groupby("team").id.transform("size")
    )


def test_top_n_per_group_matches_pandas_head(skewed, in_order):
    top_rows = collect_sorted_rows(
        top_n_per_group(skewed, ["team"], [desc("score"), "id"], 9, "place"),
        "team",
        "place",
    )
    assert [row["id"] for row in top_rows] == list(in_order.groupby("team").head(9).id)


def test_row_numbers_are_contiguous_across_partitions(skewed):
    numbered_rows = collect_sorted_rows(
        with_row_number(skewed.where("id % 3 = 1"), "row_no"), "id"
    )
    assert [row["row_no"] for row in numbered_rows] == list(range(1, 1001))


def test_collect_summary_raises_above_row_limit(skewed):
    with pytest.raises(ValueError, match="at most 10 teams"):
        collect_summary(skewed, "teams", limit=10)


@pytest.mark.parametrize("fan_in", [2, 32])
def test_tree_aggregation_is_independent_of_fan_in(skewed, monkeypatch, fan_in):
    def compute_partial_sums(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return [(0, np.array([len(ids), ids.sum()])), (1, np.ones(1))]

    monkeypatch.setattr(tasks, "FAN_IN", fan_in)
    totals = tasks.sum_over_partitions(
        skewed, compute_partial_sums, 5, 24, lambda key, total: total + key
    )
    assert {key: list(totals[key]) for key in totals} == {
        0: [3000, sum(range(3000))],
        1: [6],
    }
