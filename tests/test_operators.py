"""Test the distributed algorithms against brute force, using skewed keys and edge-case values."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from smeltery.operators.as_of import lookup_as_of
from smeltery.operators.components import connected_components
from smeltery.operators.cooccurrence import find_frequent_pairs
from smeltery.operators.joins import lookup_join
from smeltery.operators.near_matches import find_pairs_within_one_edit
from smeltery.operators.numbering import number_rows, running_totals
from smeltery.session import run_in_parallel
from tests.support import assert_rows, make_df, settings


def capped_edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings, capped at 2."""
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return min(sum(a != b for a, b in zip(left, right, strict=True)), 2)
    positions = range(len(longer)) if len(longer) == len(shorter) + 1 else []
    return 1 if any(longer[:i] + longer[i + 1 :] == shorter for i in positions) else 2


@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_preserves_rows_and_distinguishes_null_from_empty(
    spark, nulls_match
):
    df = make_df(spark, "key string", zip([None, "", "", "a", "A"]))
    lookup_df = make_df(spark, "id string, label int", [(None, 0), ("", 1), ("a", 2)])
    assert_rows(
        lookup_join(df, lookup_df, {"key": "id"}, nulls_match=nulls_match),
        [(None, 0 if nulls_match else None), ("", 1), ("", 1), ("a", 2), ("A", None)],
    )


def test_as_of_lookup_returns_latest_version_at_or_before_row_time(spark):
    rng = random.Random(1)
    keys = [None, 1, 1, 1, 2, 3]
    times = [None, *range(12)]
    rows = [(rng.choice(keys), rng.choice(times)) for _ in range(200)]
    versions = {row: rng.choice([None, "a", "b"]) for row in rng.sample(rows, 20)}

    def get_value_as_of(key, time):
        if key is None or time is None:
            return None
        starts = [
            start for k, start in versions if k == key and start in range(time + 1)
        ]
        return versions[key, max(starts)] if starts else None

    versions_df = make_df(
        spark, "key int, at int, value string", [(*k, versions[k]) for k in versions]
    )
    result_df = lookup_as_of(
        make_df(spark, "key int, at int", rows), versions_df, ["key"], "at"
    )
    assert_rows(result_df, [(*row, get_value_as_of(*row)) for row in rows])


@pytest.mark.parametrize("count", [0, 3, 5000])
def test_row_numbers_have_no_gaps_across_partitions(spark, count):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(
            spark.range(count), [F.desc("id")], "number", start=2**40
        )
    assert_rows(numbered_df, [(n, 2**40 + count - 1 - n) for n in range(count)])


@pytest.mark.parametrize("count", [0, 3, 1000])
def test_running_totals_accumulate_across_partitions(spark, count):
    amounts = {"rows": F.lit(1), "odd": F.expr("IF(id % 2 = 1, id, NULL)")}
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = running_totals(spark.range(count).repartition(5), ["id"], amounts)
    assert_rows(totals_df, [(n, n + 1, ((n + 1) // 2) ** 2) for n in range(count)])


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *pairwise(chain),
        *((2999, leaf) for leaf in range(2000, 2400)),
        *((rng.randrange(150), rng.randrange(150)) for _ in range(100)),
        *[(-1, -2), (-2, -3), (-3, -1), (-3, -1), (5000, 5000), (None, 1)],
    ]
    components: dict[int, set[int]] = {}
    for src, dst in edges[:-1]:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    assert_rows(
        connected_components(make_df(spark, "one bigint, two bigint", edges)),
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


@pytest.mark.parametrize(
    ("min_support", "items_per_tile"), [(3, 256), (3, 4), (2, 7), (1, 4)]
)
def test_frequent_pairs_are_exact_for_any_basket_size(
    spark, min_support, items_per_tile
):
    rng = random.Random(3)
    sizes = [60, 55, 40, 40, 12, *(rng.randint(1, 6) for _ in range(80))]
    baskets = [sorted(rng.sample(range(60), size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    support = Counter(item for basket in baskets for item in basket)
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_rows(
        find_frequent_pairs(
            make_df(spark, "basket int, item int", rows), min_support, items_per_tile
        ),
        [
            (a, b, n, support[a], support[b])
            for (a, b), n in pair_counts.items()
            if n >= min_support
        ],
    )


def test_basket_with_every_item_avoids_pair_explosion(spark):
    num_items = 100_000
    full_basket_df = spark.range(num_items).selectExpr("0 AS basket", "id AS item")
    pair_baskets_df = spark.range(2 * num_items).selectExpr(
        "int(1 + id div 2)", f"id % {num_items}"
    )
    pairs_df = find_frequent_pairs(full_basket_df.union(pair_baskets_df), min_support=3)
    assert_rows(pairs_df.groupBy("together").count(), [(3, num_items // 2)])


@pytest.mark.parametrize("copies_per_tile", [2, 256])
def test_near_matches_are_exactly_the_pairs_within_one_edit(spark, copies_per_tile):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab😀", k=rng.randint(0, 6))) for _ in range(250)]
    long_text = "".join(rng.choices("ab", k=3000))
    for i in (0, 1, 213, 214, 1500, 2999):
        texts += [
            long_text[:i] + edit + long_text[i + 1 :]
            for edit in ("", "c", "cc", long_text[i])
        ]
    rows = [
        (n, rng.randrange(2) if len(text) < 9 else 0, text)
        for n, text in enumerate(texts)
    ]

    df = make_df(spark, "id int, block int, text string", rows)
    assert_rows(
        find_pairs_within_one_edit(df, copies_per_tile),
        [
            (a, b, block, distance)
            for (a, block, left), (b, other_block, right) in combinations(rows, 2)
            if block == other_block
            and (distance := capped_edit_distance(left, right)) <= 1
        ],
    )


def test_parallel_actions_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]
