"""Product recommendations from association rules mined from order baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import materialize
from smeltery.operators.cooccurrence import find_frequent_pairs
from smeltery.operators.joins import lookup_join
from smeltery.operators.numbering import number_rows
from smeltery.operators.ranking import top_n_per_key
from smeltery.operators.spreading import hash_repartition, repartition_by_row_count
from smeltery.operators.stacking import union_all
from smeltery.plans import star
from smeltery.plans.feeds import CRM_SALES
from smeltery.session import run_in_parallel
from smeltery.warehouse import open_layers

#: Pseudo-count of orders used to smooth a rule's confidence towards the item's overall popularity.
PRIOR_ORDERS = 50

#: Initial scan depth of each rule list, as a multiple of `count`, and its growth factor per iteration.
FIRST_DEPTH, DEEPENING = 3, 16

#: Skew threshold: candidates for customers with more purchases than this are spread across tasks.
LARGE_ACCOUNT = 4096

_POSITIONS_PER_CHUNK = 4096

# Rule ranks start at 1 and purchases get rank 0, so one aggregation both picks an item's best rule
# and detects items the customer has already bought.
_OWNED_RANK_EXPR = "0L AS rank"


def product_recommendations(
    spark: SparkSession, data_dir: str, count: int = 5, min_orders: int = 3
) -> DataFrame:
    """Recommend the top `count` active products that each current customer has not bought.

    `score` estimates the probability that an order contains the product, given that it contains
    `because_of`, a product the customer has bought. Where no rule beats overall popularity, as for
    customers without orders, `because_of` is null and `score` is the share of all orders.
    """
    layers = open_layers(spark, data_dir)
    sales = layers.cleansed(CRM_SALES).select("sls_cust_id", "sls_prd_key")
    inputs = [
        layers.baskets(),
        star.dim_products(layers.silver, ["product_key_number"]).toDF("item"),
        sales.toDF("customer_id", "item").dropna().distinct(),
        star.dim_customers(layers.silver, ["customer_id"]),
    ]
    basket_items, active_items, purchases, customers = run_in_parallel(
        spark, materialize, inputs
    )
    rules = mine_association_rules(basket_items, active_items, min_orders)
    return recommend(rules, purchases, customers, count).selectExpr(
        "customer_id",
        "position",
        "item AS product_key",
        "score",
        "anchor AS because_of",
    )


def mine_association_rules(
    basket_items: DataFrame, active_items: DataFrame, min_orders: int
) -> DataFrame:
    """Mine rules (`anchor`, `item`, `score`) for active items; a null anchor applies to everyone."""
    n_baskets = max(basket_items.select("basket").distinct().count(), 1)
    popularity = active_items.dropna().join(
        basket_items.groupBy("item").count(), "item", "left"
    )
    popularity = popularity.select(
        "item", (F.zeroifnull("count") / n_baskets).alias("score")
    )

    directed_pairs = find_frequent_pairs(basket_items, min_orders).selectExpr(
        """stack(2, item_a, count_a, item_b, count_b,
                    item_b, count_b, item_a, count_a) AS (anchor, with_anchor, item, with_item)""",
        "together",
    )
    support = F.col("with_item") / n_baskets
    confidence = (F.col("together") + support * PRIOR_ORDERS) / (
        F.col("with_anchor") + PRIOR_ORDERS
    )
    rules = lookup_join(
        directed_pairs.filter(confidence > support), active_items, ["item"], "left_semi"
    )
    return union_all(
        [rules.select("anchor", "item", confidence.alias("score")), popularity]
    )


def recommend(
    rules: DataFrame, purchases: DataFrame, customers: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top `count` items not in `purchases`, each scored by its best rule.

    The result matches an exhaustive search. Each anchor's rules form a ranked list, of which only
    a short prefix is scanned at first. The scan continues for a customer only while the last rule
    read would still rank in their top `count`. Rules and items use integer ids until the final join.
    """
    ranked = number_rows(
        materialize(rules), [-F.col("score"), "item", "anchor"], "rank"
    )
    item_ids = materialize(ranked.groupBy("item").agg(F.min("rank").alias("item_no")))
    encoded_rules = lookup_join(ranked, item_ids, ["item"]).select(
        "anchor", "item_no", "rank"
    )
    rule_lists = number_rows(encoded_rules, ["anchor", "rank"], "place")
    depth, completed = FIRST_DEPTH * count, []
    top_rules = _get_top_rules(rule_lists, depth)
    top_items = _get_initial_candidates(
        top_rules, item_ids, purchases, customers, count
    )
    cursors = _join_customers_to_lists(
        top_rules.filter("place < end").drop("head"), purchases, customers
    )
    cursors = lookup_join(cursors, customers, ["customer_id"], "left_semi")
    while True:
        top_items = materialize(top_items)
        cutoffs = top_items.filter(F.col("position") == count).selectExpr(
            "customer_id", "rank AS bar"
        )
        pending = lookup_join(cursors, cutoffs, ["customer_id"]).filter(
            "bar IS NULL OR rank < bar"
        )
        pending = materialize(pending.select("customer_id", "place", "end"))
        completed.append(top_items.join(pending, "customer_id", "left_anti"))
        if pending.isEmpty():
            recommendations = lookup_join(union_all(completed), ranked, ["rank"])
            return recommendations.select(
                "customer_id", "position", "anchor", "item", "score"
            )
        depth *= DEEPENING
        owned, top_items = (
            df.join(pending, "customer_id", "left_semi")
            for df in (purchases, top_items)
        )
        owned = lookup_join(owned, item_ids, ["item"], "inner").selectExpr(
            "customer_id", "item_no", _OWNED_RANK_EXPR
        )
        next_rules = lookup_join(
            _expand_next_positions(pending, depth),
            rule_lists.drop("anchor"),
            ["place"],
            "inner",
        )
        cursors = next_rules.filter("pauses AND place < end")
        top_items = _top_unowned_items(
            union_all([next_rules, top_items.drop("position"), owned]), count
        )


def _get_top_rules(rule_lists: DataFrame, depth: int) -> DataFrame:
    """Return each list's top `depth` rules, the last one's `rank` and `place`, and the list's `end`."""
    bounds = rule_lists.groupBy("anchor").agg(
        F.min("place").alias("top"), F.max("place").alias("end")
    )
    top_rules = lookup_join(rule_lists, bounds, ["anchor"], nulls_match=True).filter(
        f"place < top + {depth:d}"
    )
    rule_array = F.collect_list(F.struct("item_no", "rank")).alias("head")
    cursor_columns = (F.max(name).alias(name) for name in ("rank", "place", "end"))
    return materialize(top_rules.groupBy("anchor").agg(rule_array, *cursor_columns))


def _join_customers_to_lists(
    lists: DataFrame, purchases: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each `customer_id` to the `lists` rows whose `anchor` is null or purchased, dropping `anchor`."""
    lists = materialize(
        lists.select("anchor", F.struct(*lists.columns[1:]).alias("list"))
    )
    # The global list is a single bounded value, so a scalar subquery avoids a join on a hot key.
    global_rows = customers.withColumn(
        "list", lists.filter("anchor IS NULL").select("list").scalar()
    )
    anchored_rows = lookup_join(purchases, lists, {"item": "anchor"}, "inner").drop(
        "item"
    )
    return (
        global_rows.union(anchored_rows)
        .filter("list IS NOT NULL")
        .select("customer_id", "list.*")
    )


def _get_initial_candidates(
    top_rules: DataFrame,
    item_ids: DataFrame,
    purchases: DataFrame,
    customers: DataFrame,
    count: int,
) -> DataFrame:
    """Return each customer's best candidates from the top rules of the lists that apply to them.

    Rules are shuffled as arrays and exploded within the customer's partition, so only large
    accounts have their candidates shuffled row by row.
    """
    owned_markers = item_ids.dropna().selectExpr(
        "item AS anchor", f"array(struct(item_no, {_OWNED_RANK_EXPR})) AS head"
    )
    top_rules = (
        top_rules.select("anchor", "head").union(owned_markers).groupBy("anchor")
    )
    top_rules = top_rules.agg(F.flatten(F.collect_list("head")).alias("head"))
    purchase_counts = purchases.groupBy("customer_id").count()
    large_accounts = materialize(
        purchase_counts.filter(F.col("count") > LARGE_ACCOUNT).select("customer_id")
    )

    def get_customer_lists(how: str) -> DataFrame:
        filtered = (
            lookup_join(df, large_accounts, ["customer_id"], how)
            for df in (purchases, customers)
        )
        return _join_customers_to_lists(top_rules, *filtered)

    row_count = purchases.count() + customers.count()
    groups = [
        repartition_by_row_count(
            get_customer_lists("left_anti"), ["customer_id"], row_count
        )
    ]
    if not large_accounts.isEmpty():
        groups.append(get_customer_lists("left_semi"))
    top_items = (
        _top_unowned_items(df.select("customer_id", F.inline("head")), count)
        for df in groups
    )
    return lookup_join(
        union_all(top_items), customers, ["customer_id"], "left_semi", nulls_match=True
    )


def _top_unowned_items(candidates: DataFrame, count: int) -> DataFrame:
    """Return each customer's top `count` items that they have not bought, with their `position`."""
    best_ranks = candidates.groupBy("customer_id", "item_no").agg(
        F.min("rank").alias("rank")
    )
    return top_n_per_key(
        best_ranks.filter("rank > 0"), ["customer_id"], ["rank"], count, "position"
    )


def _expand_next_positions(cursors: DataFrame, depth: int) -> DataFrame:
    """Explode each cursor into its next `depth` positions. Chunking avoids skew from large accounts."""
    ranges = cursors.withColumn("stop", F.least("end", F.col("place") + depth))
    chunk_starts = F.sequence(F.col("place") + 1, "stop", F.lit(_POSITIONS_PER_CHUNK))
    chunks = hash_repartition(
        ranges.withColumn("start", F.explode(chunk_starts)), ["customer_id", "start"]
    )
    positions = F.sequence(
        "start", F.least("stop", F.col("start") + (_POSITIONS_PER_CHUNK - 1))
    )
    return chunks.withColumn("place", F.explode(positions)).selectExpr(
        "customer_id", "place", "end", "place = stop AS pauses"
    )
