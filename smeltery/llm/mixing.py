"""Weighted data mixing with hierarchical token budgets, using only native Spark expressions.

Budgets are allocated top-down. Siblings split their parent's budget by weight, and any shortfall
is redistributed among the other siblings; a parent's budget is reduced only when its children
together cannot fill it. Each leaf then samples documents in seeded epochs up to its budget.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.files import materialize
from smeltery.functions.columns import all_of, column
from smeltery.llm.words import WORD_PATTERN
from smeltery.operators.joins import lookup_join

# Number of leading sort key bits used to range-bucket an epoch, in a coarse pass and then a fine
# pass. Only one fine bucket per leaf is ever sorted.
_STRETCH_BITS = (8, 16)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the source hierarchy, weights and size of the mix.

    `levels` lists the hierarchy columns from the top down. `weights` maps node paths to weights
    relative to their siblings; `"*"` in a path is a wildcard, and the first matching path applies.
    Other nodes use `default_weight`, and a weight of 0 excludes a node. `total_tokens` is the
    target size and defaults to the input's token count. Each document is sampled at most
    `max_epochs` times.
    """

    levels: Sequence[str] = ("domain", "lang", "source")
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (self.default_weight, *self.weights.values())
        if not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("weights must be finite and not negative")
        if not self.levels or not all(
            0 < len(path) <= len(self.levels) for path in self.weights
        ):
            raise ValueError(
                "there must be a level, and paths must have from one to all levels"
            )
        if self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "max_epochs must be at least 1, and total_tokens not negative"
            )

    def weight(self, node: Column, depth: int) -> Column:
        """Return the weight of a node, given its path as an array of `depth` values."""
        cases = []
        for path, weight in self.weights.items():
            if len(path) == depth:
                segments = [
                    (i, segment) for i, segment in enumerate(path) if segment != "*"
                ]
                matches = all_of(
                    node[i].eqNullSafe(F.lit(segment)) for i, segment in segments
                )
                cases.append(F.when(matches, float(weight)))
        return F.coalesce(*cases, F.lit(float(self.default_weight)))


def word_count() -> Column:
    """Count the words in `text`, as a fallback when no token count is provided."""
    return F.regexp_count("text", F.lit(WORD_PATTERN))


def mix_sources(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Sample documents according to `config`, returning one row per sampled occurrence.

    Adds or replaces `epoch` (zero-based), `n_tokens` and `order_key`; other columns pass through.
    Sorted by epoch and order key, a leaf's rows are the longest prefix of its seeded epochs that
    fits its budget. Documents are never truncated.

    Null is a valid grouping value at every level. Documents with a zero or null token count are
    dropped. The order depends only on `doc_id` and the token count, so rows in a leaf that share
    both are included or excluded together.
    """
    n_tokens = (word_count() if tokens is None else tokens).cast("long")
    leaf_path = F.array(*(column(level).cast("string") for level in config.levels))
    rows = docs.select(
        F.struct("*").alias("row"),
        leaf_path.alias("node"),
        "doc_id",
        n_tokens.alias("n_tokens"),
    )
    sizes = materialize(rows.drop("row")).filter("n_tokens > 0")
    sampling_plan = materialize(
        _with_cutoffs(sizes, allocate_leaf_budgets(sizes, config), config.seed)
    )

    before_cutoff = _place(F.col("full_epochs"), config.seed) < F.col("cutoff")
    n_epochs = F.col("full_epochs") + F.coalesce(before_cutoff.cast("int"), F.lit(0))
    epochs = F.when(
        (n_epochs > 0) & (F.col("n_tokens") > 0), F.sequence(F.lit(0), n_epochs - 1)
    )
    sampled = lookup_join(rows, sampling_plan, ["node"]).withColumn(
        "epoch", F.explode(epochs)
    )
    added_cols = ("epoch", "n_tokens", "order_key")
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return sampled.withColumn(
        "order_key", _order_key(F.col("epoch"), config.seed)
    ).select(*passthrough_cols, *added_cols)


def allocate_leaf_budgets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each leaf's `tokens` and `budget` from rows of `node` (leaf path) and `n_tokens`."""
    leaves = materialize(sizes.groupBy("node").agg(F.sum("n_tokens").alias("tokens")))
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    depths = range(1, len(config.levels) + 1)
    leaves = leaves.filter(
        all_of(config.weight(F.col("node"), depth) > 0 for depth in depths)
    )

    budgets = None
    for depth in depths:
        nodes = (
            leaves.groupBy(F.slice("node", 1, depth).alias("node"))
            .agg(F.sum("tokens").alias("tokens"))
            .withColumns(
                {
                    "parent": F.slice("node", 1, depth - 1),
                    "weight": config.weight(F.col("node"), depth),
                    "supply": F.col("tokens") * config.max_epochs,
                }
            )
        )
        if budgets is None:
            nodes = nodes.withColumn("offered", F.lit(total_budget))
        else:
            parent_budgets = budgets.selectExpr("node AS parent", "budget AS offered")
            nodes = lookup_join(nodes, parent_budgets, ["parent"])
        budgets = _allocate_sibling_budgets(nodes)
    return materialize(budgets)


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget by weight, capping every node at its supply (water-filling).

    Siblings are ordered by supply per unit of weight. Each node's candidate rate is the remaining
    budget over the remaining weight, assuming all earlier siblings are exhausted. The highest
    candidate is the actual allocation rate.
    """
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(F.col("supply") / F.col("weight"), "node")
    cumulative_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    desc_window = sibling_window.orderBy(
        (F.col("supply") / F.col("weight")).desc(), F.desc("node")
    )
    remaining_budget = (
        F.col("offered") - F.sum("supply").over(cumulative_window) + F.col("supply")
    )
    rates = nodes.withColumn(
        "rate", remaining_budget / F.sum("weight").over(desc_window)
    )
    shares = rates.withColumn(
        "share", F.max("rate").over(sibling_window) * F.col("weight")
    )

    # Rounding the running total, rather than each share, keeps the sum of the siblings exact.
    running_total = F.round(
        F.sum(F.least("share", "supply")).over(cumulative_window)
    ).cast("long")
    budget = F.col("reached") - F.lag("reached", 1, 0).over(asc_window)
    return shares.withColumn("reached", running_total).select(
        "node", "tokens", F.least(budget, "supply").alias("budget")
    )


def _with_cutoffs(sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Compute each leaf's `full_epochs` and the exclusive `cutoff` in its final, partial epoch.

    To avoid sorting a whole leaf in one task, tokens are summed per sort key bucket, and only the
    bucket where the budget runs out is scanned row by row.
    """
    leaves = budgets.selectExpr(
        "node",
        "CAST(budget DIV tokens AS INT) AS full_epochs",
        "budget % tokens AS room",
    )
    rows = lookup_join(sizes, leaves.filter("room > 0"), ["node"], "inner")
    rows = rows.withColumn("place", _place(F.col("full_epochs"), seed))
    for bits in _STRETCH_BITS:
        rows = rows.withColumn("stretch", F.shiftright("place.key", 64 - bits))
        cutoff_buckets = _find_first_overflow(rows, "stretch")
        rows = materialize(
            lookup_join(rows.drop("room"), cutoff_buckets, ["node", "stretch"], "inner")
        )
    cutoffs = _find_first_overflow(rows, "place").selectExpr("node", "place AS cutoff")
    return lookup_join(leaves.drop("room"), cutoffs, ["node"])


def _find_first_overflow(rows: DataFrame, order_col: str) -> DataFrame:
    """Find each leaf's first `order_col` value where the running token total exceeds `room`.

    In the result, `room` is the budget remaining just before that value.
    """
    totals = rows.groupBy("node", "room", order_col).agg(
        F.sum("n_tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("node").orderBy(order_col)
    ) - F.col("tokens")
    remaining = totals.withColumn("room", F.col("room") - preceding_tokens)
    return remaining.filter("room >= 0 AND tokens > room").drop("tokens")


def _order_key(epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), epoch, "doc_id", "n_tokens")


def _place(epoch: Column, seed: int) -> Column:
    return F.struct(_order_key(epoch, seed).alias("key"), "doc_id")
