"""Fuzzy matching of strings within edit distance 1 in each block, without a cross join.

Matching strings are identical outside the segment that contains the edit. Each distinct string is
therefore indexed by one signature per segment, a hash of everything except that segment. A first
pass uses a few coarse segments; a second masks individual characters, only in segments with a
shared signature. Strings that share a fine signature are candidate matches, so the cost scales with
the number of matches rather than the number of possible pairs in the block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.files import materialize
from smeltery.operators.joins import lookup_join
from smeltery.operators.spreading import hash_repartition

COPIES_PER_TILE = 256


def find_pairs_within_one_edit(
    df: DataFrame, copies_per_tile: int = COPIES_PER_TILE
) -> DataFrame:
    """Return all pairs of rows in the same block whose texts are at most one edit apart.

    `df` must have non-null `id`, `block` and `text` columns, and `id` must be unique.

    Returns `id_a` < `id_b`, `block` and `distance`: 0 for equal texts, 1 if inserting, deleting or
    replacing one code point turns one into the other.
    """
    df = materialize(df.select("id", "block", "text"))
    grouped = df.groupBy("block", "text")
    texts_df = materialize(
        grouped.agg(F.min("id").alias("spelling"), F.count("*").alias("copies"))
    )
    duplicates_df = texts_df.filter("copies > 1").selectExpr(
        "spelling AS one", "spelling AS two", "copies", "0 AS distance"
    )
    matches_df = _find_one_edit_variants(texts_df).unionByName(duplicates_df)

    # Expand each pair of matching texts into all of its row pairs. Salt the right side with `tile`
    # so that the join for a heavily duplicated text is spread across tasks.
    num_salts = F.ceil(F.col("copies") / copies_per_tile).cast("int")
    records_df = lookup_join(df, texts_df, ["block", "text"], "inner")
    left_df = records_df.selectExpr("id AS first", "spelling AS one").join(
        matches_df, "one"
    )
    left_df = left_df.withColumn("tile", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    right_df = records_df.withColumn("tile", F.pmod(F.hash("id"), num_salts))
    right_df = right_df.selectExpr("id AS second", "block", "spelling AS two", "tile")
    pairs_df = hash_repartition(left_df, ["two", "tile"]).join(
        hash_repartition(right_df, ["two", "tile"]), ["two", "tile"]
    )
    return pairs_df.filter("distance = 1 OR first < second").selectExpr(
        "least(first, second) AS id_a",
        "greatest(first, second) AS id_b",
        "block",
        "distance",
    )


def _find_one_edit_variants(texts_df: DataFrame) -> DataFrame:
    """Return text ID pairs (`one`, `two`) at edit distance 1, with the `copies` count of `two`."""
    # Pairs are aligned to the `width` of the longer text, so each text is indexed at two widths.
    segments_df = texts_df.selectExpr(
        "spelling",
        "text",
        "xxhash64(block) AS signature",
        "explode(array(length(text), length(text) + 1)) AS width",
    ).filter("width > 0")
    # The cube root balances the cost of the two passes for very long texts.
    coarse_df = _mask_each_part(
        segments_df, F.expr("least(width, greatest(2, int(cbrt(width))))")
    )
    shared_df = (
        coarse_df.groupBy("signature").count().filter("count > 1").select("signature")
    )
    fine_df = _mask_each_part(
        lookup_join(coarse_df, shared_df, ["signature"], "left_semi"), F.col("width")
    )

    # Bucket size is bounded by the alphabet: one entry per masked character, plus one for deletion.
    buckets_df = fine_df.groupBy("signature").agg(
        F.sort_array(F.collect_set("spelling")).alias("ids")
    )
    candidates_df = (
        buckets_df.filter("size(ids) > 1")
        .selectExpr("ids", "posexplode(ids) AS (place, two)")
        .selectExpr("explode(slice(ids, 1, place)) AS one", "two")
        .distinct()
    )

    # Compare the actual texts to remove false positives caused by hash collisions.
    left_df = texts_df.selectExpr(
        "spelling AS one", "block AS other_block", "text AS other_text"
    )
    joined_df = lookup_join(
        lookup_join(candidates_df, left_df, ["one"]), texts_df, {"two": "spelling"}
    )
    matches_df = joined_df.filter(
        "block = other_block AND levenshtein(text, other_text, 1) = 1"
    )
    return matches_df.selectExpr("one", "two", "copies", "1 AS distance")


def _mask_each_part(df: DataFrame, num_segments: Column) -> DataFrame:
    """Return one row per segment with its text and width, hashing the rest into the signature.

    The suffix is measured from the end, so that a text one character shorter than `width` aligns
    with a full-width text on both sides of the segment.
    """
    segments_df = df.withColumn("parts", num_segments).selectExpr(
        "*", "explode(sequence(0L, parts - 1)) AS part"
    )
    bounds_df = segments_df.selectExpr(
        "*",
        "int(part * width div parts) AS head",
        "int(width - (part + 1) * width div parts) AS tail",
    )
    return bounds_df.selectExpr(
        "spelling",
        "xxhash64(signature, width, part, left(text, head), right(text, tail)) AS signature",
        "substr(text, head + 1, length(text) - head - tail) AS text",
        "width - head - tail AS width",
    )
