"""Match ERP ids to CRM customer numbers, tolerating padding, case differences and typos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.files import materialize
from smeltery.functions.cleansing import normalize_identifier, strip_prefix
from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import first_per_key
from smeltery.operators.stacking import union_all
from smeltery.plans.feeds import ERP_PREFIX_LENGTH

#: Characters masked per blocking key, so the alphabet size bounds how many numbers share a key.
_MASK_WIDTH = 2

#: Hash slots per length and mask position. The occupied slots summarize the numbers' blocking keys.
_NUM_SLOTS = 256


def link_erp_ids(erp_ids: DataFrame, crm_numbers: DataFrame) -> DataFrame:
    """Return each ERP id (`cid`) with its best `number`, match `probability` and match `kind`.

    `crm_numbers` must be normalized. A normalized id that equals a number, either in full (`same`)
    or with its prefix stripped (`prefixed`), is an exact match. Other ids are compared with the
    numbers that have no exact match: they are `misspelt` if any is one edit away, and `unmatched`
    otherwise. Both inputs must be deduplicated.

    Customer numbers are dense, so a single edit often matches an unrelated customer. This chance
    match rate is estimated from the exactly matched ids, for which every such neighbour is a false
    positive. A fuzzy match is scored by how far its edit type exceeds that rate among the remaining
    ids, and the score is split among competing ids and numbers.
    """
    variants = lookup_join(
        _generate_id_variants(erp_ids),
        crm_numbers.withColumn("certain", F.lit(True)),
        ["number"],
    )
    variants = variants.filter("certain OR form = 0").fillna({"certain": False})
    match_statuses = materialize(
        first_per_key(variants, ["cid"], [F.desc("certain"), "form"])
    )
    exact_matches = match_statuses.filter("certain")
    unmatched_numbers = materialize(
        crm_numbers.join(exact_matches, "number", "left_anti")
    )
    candidates = _find_one_edit_candidates(
        _generate_id_variants(match_statuses.select("cid", "certain")),
        unmatched_numbers,
    )
    # For exactly matched ids, only the edit types that produce a false positive matter.
    candidates = materialize(
        candidates.withColumn("number", F.expr("IF(certain, NULL, number)")).distinct()
    )

    status_counts = dict(match_statuses.groupBy("certain").count().collect())
    expected_false_matches = (
        F.count_if("certain")
        / max(status_counts.get(True, 0), 1)
        * status_counts.get(False, 0)
    )
    precision = F.greatest(
        1 - F.try_divide(expected_false_matches, F.count_if(~F.col("certain"))),
        F.lit(0.0),
    )
    precision_by_edit = (
        candidates.drop("number")
        .distinct()
        .groupBy("edit")
        .agg(precision.alias("genuine"))
    )

    fuzzy_matches = lookup_join(
        candidates.filter("NOT certain"), precision_by_edit, ["edit"]
    )
    for key in ("cid", "number"):
        score_totals = fuzzy_matches.groupBy(key).agg(
            F.sum("genuine").alias(f"for_{key}")
        )
        fuzzy_matches = lookup_join(fuzzy_matches, score_totals, [key])
    scored_matches = fuzzy_matches.selectExpr(
        "cid", "number", "genuine / greatest(for_cid, for_number, 1) AS probability"
    )
    best_matches = first_per_key(
        scored_matches, ["cid"], [F.desc("probability"), "number"]
    )
    exact_kind_expr = "IF(form = 0, 'same', 'prefixed') AS kind"
    remaining_ids = match_statuses.filter("NOT certain").select("cid")
    links = [
        exact_matches.selectExpr("cid", "number", "1D AS probability", exact_kind_expr),
        lookup_join(
            remaining_ids, best_matches.withColumn("kind", F.lit("misspelt")), ["cid"]
        ),
    ]
    return union_all(links).fillna({"probability": 0.0, "kind": "unmatched"})


def _generate_id_variants(erp_ids: DataFrame) -> DataFrame:
    """Explode each id into normalized `number` variants: full (`form` 0) and unprefixed (1)."""
    normalized_id = normalize_identifier("cid")
    variants = F.posexplode(
        F.array(normalized_id, strip_prefix(normalized_id, ERP_PREFIX_LENGTH))
    )
    return erp_ids.select("*", variants.alias("form", "number")).filter(
        "form = 0 OR number != ''"
    )


def _find_one_edit_candidates(
    id_variants: DataFrame, crm_numbers: DataFrame
) -> DataFrame:
    """Pair each `cid` with the numbers at edit distance 1.

    `edit` is `length` (insertion or deletion), `digit` (digit-for-digit substitution) or `other`.
    The result may contain duplicate pairs. A blocking key (`gap`) whose slot no number occupies
    cannot match, so it is filtered out before the shuffle.
    """
    crm_hashes = _explode_masked_hashes(crm_numbers, "other_length", "length(number)")
    occupied_slots = materialize(crm_hashes.select("slot").distinct())
    erp_hashes = lookup_join(
        _explode_masked_hashes(id_variants, "length(number)", "other_length"),
        occupied_slots,
        ["slot"],
        "left_semi",
    )
    erp_hashes = erp_hashes.selectExpr("cid", "certain", "number AS written", "gap")
    pairs = erp_hashes.join(crm_hashes.select("number", "gap"), "gap")
    format_patterns = (
        F.regexp_replace(name, "[0-9]", "0") for name in ("written", "number")
    )
    edit_type = (
        F.when(F.length("written") != F.length("number"), "length")
        .when(F.equal_null(*format_patterns), "digit")
        .otherwise("other")
    )
    verified_pairs = pairs.filter("levenshtein(written, number, 1) = 1")
    return verified_pairs.select("cid", "certain", "number", edit_type.alias("edit"))


def _explode_masked_hashes(
    df: DataFrame, id_length: str, number_length: str
) -> DataFrame:
    """Emit one row per mask position in `number`, hashing the unmasked text as a blocking key.

    Positions are relative to the longer of the two strings, for each `other_length` reachable in
    one edit. The suffix is taken from the end so that both strings align on either side of the mask.
    """
    lengths_expr = (
        "explode(sequence(length(number) - 1, length(number) + 1)) AS other_length"
    )
    max_length = "greatest(length(number), other_length)"
    position_key = f"{id_length}, {number_length}, at"
    unmasked_parts = (
        f"left(number, at), right(number, {max_length} - at - {_MASK_WIDTH})"
    )
    return (
        df.selectExpr("*", lengths_expr)
        .selectExpr("*", f"explode(sequence(0, {max_length} - 1, {_MASK_WIDTH})) AS at")
        .selectExpr("*", f"xxhash64({position_key}, {unmasked_parts}) AS gap")
        .selectExpr(
            *df.columns,
            "gap",
            f"xxhash64({position_key}, pmod(gap, {_NUM_SLOTS})) AS slot",
        )
    )
