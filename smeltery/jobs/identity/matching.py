"""Probabilistic record linkage of customers on name, birth date, gender and country.

Records with identical comparison values are deduplicated into one *profile*, so exact duplicates
are never compared pairwise. Two profiles form a candidate pair if they have the same birth date
and names within edit distance 1, or if they shared a customer number and their names partially
match. Matched pairs are clustered with connected components.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.files import materialize
from smeltery.jobs.identity.match_weights import (
    MISSING_LEVEL,
    estimate_match_probabilities,
)
from smeltery.operators.components import connected_components
from smeltery.operators.joins import lookup_join
from smeltery.operators.near_matches import find_pairs_within_one_edit
from smeltery.operators.ranking import first_per_key
from smeltery.operators.stacking import union_all

#: The columns that define a profile.
PROFILE_COLUMNS = ("first_name", "last_name", "birth_date", "gender", "country")

#: The fields of a comparison pattern. Except for the name, non-null values compare as `same` or `other`.
COMPARISON_FIELDS = ("name", "birth_date", "gender", "country")

#: Assumed ratio of fuzzy (edit distance 1) to exact name matches among pairs of different people.
FUZZY_TO_EXACT_NAME_RATIO = 10


def assign_master_ids(
    customers: DataFrame, number_links: DataFrame, min_probability: float
) -> DataFrame:
    """Map each `customer_id` to its `master_id`, the smallest id in its match cluster.

    `customers` must have `PROFILE_COLUMNS` and be cheap to scan. `number_links` holds the id pairs
    (`id_a`, `id_b`) that shared a customer number. Customers without a full name are never matched.
    """
    string_columns = ("first_name", "last_name", "country")
    customers = customers.withColumns({name: F.lower(name) for name in string_columns})
    customers = customers.withColumn(
        "name", F.concat("first_name", F.lit(" "), "last_name")
    )
    profiles = materialize(_build_profiles(customers))
    # A single-record profile already has that record's id, so only look up profiles with duplicates.
    duplicate_profiles = materialize(
        profiles.filter("copies > 1").select("id", *PROFILE_COLUMNS)
    )
    members = lookup_join(
        customers, duplicate_profiles, PROFILE_COLUMNS, nulls_match=True
    )
    profile_id = "IF(name IS NULL, NULL, coalesce(id, customer_id)) AS id"
    members = materialize(members.selectExpr("customer_id", profile_id))

    comparisons = materialize(
        _compare_pairs(_candidates(profiles, members, number_links), profiles)
    )
    is_match = F.col("pattern").isin(
        _select_match_patterns(comparisons, profiles, min_probability)
    )
    matches = comparisons.filter(is_match).select("id_a", "id_b")

    # Merge a profile's duplicates only if its self-comparison meets the match threshold.
    self_matches = matches.filter("id_a = id_b").toDF("id", "node")
    nodes = lookup_join(members, self_matches, ["id"]).selectExpr(
        "customer_id", "coalesce(node, customer_id) AS node"
    )
    return lookup_join(nodes, connected_components(matches), ["node"]).selectExpr(
        "customer_id", "coalesce(root, node) AS master_id"
    )


def _build_profiles(customers: DataFrame) -> DataFrame:
    """Return the distinct profiles with their full `name` and blocking key, `block`.

    A profile without a birth date is blocked with the profiles of the same name, provided their
    birth dates agree. Otherwise it is ambiguous and its blocking key is null.
    """
    named_customers = customers.filter("name IS NOT NULL")
    profiles = named_customers.groupBy("name", *PROFILE_COLUMNS).agg(
        F.min("customer_id").alias("id"), F.count("*").alias("copies")
    )
    birth_date_ranges = named_customers.groupBy("name").agg(
        F.min("birth_date").alias("oldest"), F.max("birth_date").alias("youngest")
    )
    imputed_block = F.coalesce(F.col("oldest").cast("string"), F.lit("unknown"))
    undated = lookup_join(
        profiles.filter("birth_date IS NULL"), birth_date_ranges, ["name"]
    ).select(
        *profiles.columns,
        F.when(F.equal_null("oldest", "youngest"), imputed_block).alias("block"),
    )
    dated = profiles.filter("birth_date IS NOT NULL").selectExpr(
        "*", "string(birth_date) AS block"
    )
    return union_all([dated, undated])


def _candidates(
    profiles: DataFrame, members: DataFrame, number_links: DataFrame
) -> DataFrame:
    """Return candidate pairs (`id_a` <= `id_b`), including self-pairs for profiles with duplicates."""
    blocked = profiles.filter("block IS NOT NULL").withColumnRenamed("name", "text")
    for side in "ab":
        profile_ids = members.withColumnRenamed("id", side)
        number_links = lookup_join(
            number_links, profile_ids.dropna(), {f"id_{side}": "customer_id"}, "inner"
        )
    return union_all(
        [
            find_pairs_within_one_edit(blocked).select("id_a", "id_b"),
            blocked.filter("copies > 1").selectExpr("id AS id_a", "id AS id_b"),
            number_links.filter("a != b").selectExpr(
                "least(a, b) id_a", "greatest(a, b) id_b"
            ),
        ]
    ).distinct()


def _compare_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return pairs with at least a partial name match, with `COMPARISON_FIELDS` levels as `pattern`."""
    left, right = F.col("a"), F.col("b")

    def is_equal(field: str) -> Column:
        return left[field] == right[field]

    def compare_field(field: str) -> Column:
        return (
            F.when(is_equal(field), "same")
            .when(~is_equal(field), "other")
            .otherwise(MISSING_LEVEL)
        )

    name_level = (
        F.when(is_equal("name"), "same")
        .when(F.levenshtein(left["name"], right["name"], threshold=1) == 1, "close")
        .when(is_equal("first_name") | is_equal("last_name"), "partly")
    )
    for side in "ab":
        profile_values = profiles.select(
            "id", F.struct("name", *PROFILE_COLUMNS).alias(side)
        )
        pairs = lookup_join(pairs, profile_values, {f"id_{side}": "id"})
    pattern = F.concat_ws(" ", name_level, *map(compare_field, COMPARISON_FIELDS[1:]))
    return pairs.filter(name_level.isNotNull()).select(
        "id_a", "id_b", pattern.alias("pattern")
    )


def _select_match_patterns(
    comparisons: DataFrame, profiles: DataFrame, min_probability: float
) -> list[str]:
    """Return the patterns that reach `min_probability`, out of 3 ** len(COMPARISON_FIELDS) possible."""
    counts = {
        tuple(text.split()): count
        for text, count in comparisons.groupBy("pattern").count().collect()
    }
    n = profiles.count()
    match_probs = estimate_match_probabilities(
        counts, _estimate_u_probabilities(profiles), n * (n - 1) / 2
    )
    return [
        " ".join(pattern)
        for pattern in match_probs
        if match_probs[pattern] >= min_probability
    ]


def _estimate_u_probabilities(profiles: DataFrame) -> list[dict[str, float]]:
    """Estimate P(level | non-match) for each of `COMPARISON_FIELDS` from value frequencies."""
    frequency = F.col("count").cast("double")
    agreeing_pairs = F.sum(frequency * (frequency - 1))
    all_pairs = F.sum(frequency) * (F.sum(frequency) - 1)
    string_columns = [
        F.col(name).cast("string").alias(name) for name in ("name", *PROFILE_COLUMNS)
    ]
    agreement_rates = (
        first_per_key(profiles, ["name", "block"], ["id"])
        .unpivot([], string_columns, "field", "value")
        .dropna()
        .groupBy("field", "value")
        .count()
        .groupBy("field")
        .agg((agreeing_pairs + 1) / (all_pairs + 2))
    )
    u_same = defaultdict(lambda: 0.5, agreement_rates.collect())
    u_name = {
        "same": u_same["name"],
        "close": min(FUZZY_TO_EXACT_NAME_RATIO * u_same["name"], 1),
        "partly": min(u_same["first_name"] + u_same["last_name"], 1),
    }
    return [
        u_name,
        *(
            {"same": u_same[field], "other": 1 - u_same[field]}
            for field in COMPARISON_FIELDS[1:]
        ),
    ]
