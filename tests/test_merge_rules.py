"""Test each merge rule against a Python reference, using shuffled rows in multiple batches."""

from __future__ import annotations

import random
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from smeltery.operators import merge_rules
from smeltery.tables import KeyedTable
from tests.support import assert_rows, make_df

SCHEMA = "key string, load int, line int, start int, value string"


def latest(key, rows):
    return [rows[-1]]


def latest_unless_deleted(key, rows):
    return [(key, *rows[-1][3:])] if rows[-1][4] != "b" else []


def newest_version(key, rows):
    latest_row = max(rows, key=lambda row: (row[3], row[1:3]))
    return [(*latest_row, latest_row != rows[-1])]


def known_values(key, rows):
    return [(key, next((row[4] for row in reversed(rows) if row[4] is not None), None))]


def versions(key, rows):
    value_by_load = {row[1]: row[4] for row in rows}
    changes = [
        next(run) for _, run in groupby(value_by_load.items(), key=lambda item: item[1])
    ]
    return [
        (key, value, version, start, end, end is None)
        for version, ((start, value), (end, _)) in enumerate(
            pairwise([*changes, (None, None)]), 1
        )
    ]


def running_totals(key, rows):
    return [(key, sum(row[3] for row in rows), rows[0][1])]


CASES = [
    (merge_rules.UpsertLatest(["key"], ["load", "line"]), latest),
    (
        merge_rules.UpsertLatest(
            ["key"], ["load", "line"], "value = 'b'", ["load", "line"]
        ),
        latest_unless_deleted,
    ),
    (merge_rules.UpsertByVersion(["key"], "start", ["load", "line"]), newest_version),
    (merge_rules.UpsertNonNull(["key"], ["value"], ["load", "line"]), known_values),
    (merge_rules.ScdType2(["key"], ["value"], "load", ["line"]), versions),
    (
        merge_rules.RunningAggregate(["key"], {"start": F.sum, "load": F.min}),
        running_totals,
    ),
]


@pytest.mark.parametrize(
    ("rule", "by_hand"), CASES, ids=[case[1].__name__ for case in CASES]
)
@pytest.mark.parametrize(
    "small_bytes", [0, 2500, 1 << 24], ids=["apart", "patched", "folded"]
)
def test_merge_result_is_independent_of_row_order_and_batching(
    spark, folder, rule, by_hand, small_bytes
):
    rng = random.Random(5)
    keys = [None, "", *["hot"] * 300, *map(str, range(600))]
    values = [None, None, "", "a", "b"]
    rows = [
        (rng.choice(keys), load, line, rng.randrange(3), rng.choice(values))
        for load in range(8)
        for line in range(300)
    ]
    rows += rng.sample(rows, 100)
    rows_by_key: dict = {}
    for row in sorted(rows, key=lambda row: row[1:3]):
        rows_by_key.setdefault(row[0], []).append(row)
    expected = [
        result for key, group in rows_by_key.items() for result in by_hand(key, group)
    ]

    rng.shuffle(rows)
    table = KeyedTable(folder, rule, small_bytes=small_bytes)
    for batch in (rows[30:], rows[15:30], [], rows[:15]):
        table.merge(make_df(spark, SCHEMA, batch))
    assert_rows(table.read(), expected)
    assert_rows(rule.apply(make_df(spark, SCHEMA, rows)), expected)
