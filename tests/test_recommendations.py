"""Test the recommender's shuffle behaviour, using synthetic rules and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame

from smeltery.jobs.models import recommendations
from tests.support import assert_rows, event_log, make_df, total_shuffle_write

BUYERS, ANCHORS, RULES_EACH = 1000, 10, 15


def make_offers_df(spark) -> DataFrame:
    """Return the top five recommendations for buyers who have purchased every anchor item.

    The first buyer has also purchased the highest-scoring item.
    """
    rules = [(n % ANCHORS, 100 + n, 1 / (1 + n)) for n in range(ANCHORS * RULES_EACH)]
    purchases = [
        (buyer, anchor) for anchor in range(ANCHORS) for buyer in range(BUYERS)
    ]
    return recommendations.recommend(
        make_df(spark, "anchor int, item int, score double", rules),
        make_df(spark, "customer_id int, item int", [*purchases, (0, 100)]),
        make_df(spark, "customer_id int", zip(range(BUYERS))),
        count=5,
    )


def expected_top_five() -> list[tuple]:
    return [
        (buyer, position, n % ANCHORS, 100 + n, 1 / (1 + n))
        for buyer in range(BUYERS)
        for position, n in enumerate(range(5) if buyer else range(1, 6), 1)
    ]


def test_candidates_are_not_shuffled_as_individual_rows(spark, tmp_path):
    with event_log(spark, tmp_path / "log"):
        assert_rows(make_offers_df(spark), expected_top_five())
    assert (
        total_shuffle_write(tmp_path / "log", "Records")
        < BUYERS * ANCHORS * RULES_EACH / 3
    )


def test_large_account_threshold_does_not_change_recommendations(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "LARGE_ACCOUNT", ANCHORS)
    assert_rows(make_offers_df(spark), expected_top_five())
