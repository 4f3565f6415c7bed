"""License detection by hashing normalized text, using only native Spark expressions.

Normalization follows the SPDX matching guidelines, which also allow the copyright holder's name to
vary in a few places. Any other change in wording produces a different digest, so a license with an
added or modified clause does not match the original.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import Location, materialize
from smeltery.llm.documents import select_id_and_text
from smeltery.llm.known_licenses import LONG_LICENSE_DIGESTS, get_license_variants
from smeltery.operators.joins import lookup_join

#: Maps spelling variants to their canonical form, with whitespace and punctuation removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches copyright notices, but not wrapped sentences that happen to start a line with "copyright".
_COPYRIGHT_LINE_PATTERN = (
    r"(?m)^[^\p{L}\p{N}\n(©]*+"
    r"(?:copyright\b(?![ \t]*+(?:[.,;\r\n]|(?:notice|holder|owner|law|licen[cs]e|interest"
    r"|statement|and|or|on|in|for|of|to|is)s?\b))|©|\(c\)[ \t]*+\d{4})"
    r".*+(?:[^\p{L}\p{N}]*+all rights reserved)?"
)
_LIST_MARKER_PATTERN = r"(?m)^[^\p{L}\p{N}\n]*+(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"

# Patterns and replacements that strip the holder's name from permissive licenses, after whitespace
# and punctuation are removed. They are only applied to texts that contain a liability disclaimer.
_DISCLAIMER_MARKER = "beliableforany"
_NAME_PATTERN = ".{1,100}?"
_NAME_REPLACEMENTS = {
    f"neitherthenames?of{_NAME_PATTERN}maybeusedtoendorse": "nonamemaybeusedtoendorse",
    f"thenames?of{_NAME_PATTERN}maynotbeusedtoendorse": "nonamemaybeusedtoendorse",
    f"isprovidedby{_NAME_PATTERN}asisandanyexpress(?:ed)?": "isprovidedasisandanyexpress",
    f"asisand{_NAME_PATTERN}disclaims?allwarranties": "asisanddisclaimsallwarranties",
    f"innoeventshall{_NAME_PATTERN}{_DISCLAIMER_MARKER}": f"innoeventshall{_DISCLAIMER_MARKER}",
}


def load_bundled_licenses(spark: SparkSession) -> DataFrame:
    """Load the license texts from `known_licenses` as `license` and `text` columns."""
    return _build_literal_table(spark, "text", get_license_variants())


def load_bundled_digests(spark: SparkSession) -> DataFrame:
    """Load `license` and `digest` for every entry in `known_licenses`, including long licenses."""
    long_digests = ((name, digest) for digest, name in LONG_LICENSE_DIGESTS.items())
    return compute_license_digests(load_bundled_licenses(spark)).union(
        _build_literal_table(spark, "digest", long_digests)
    )


def compute_license_digests(license_texts: DataFrame) -> DataFrame:
    """Hash (`license`, `text`) rows to (`license`, `digest`), to store or add to the bundled set."""
    return license_texts.select(
        "license", canonical_digest(F.col("text")).alias("digest")
    )


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read one text file per license into `license` (the file name without `.txt`) and `text`."""
    files = spark.read.text(Location(spark, folder).pattern, wholetext=True)
    name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(name.alias("license"), F.col("value").alias("text"))


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 of a text's letters and digits, after normalizing case and spelling.

    Copyright lines and list markers are ignored, as are holder names of up to 100 characters in
    BSD, ISC and MIT texts. Returns null if the normalized text is empty.
    """
    return _digest(_canonical_lines(text))


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Match each document's full text and individual lines against `known_licenses` by digest.

    `known_licenses` needs a `license` column and either `text` or `digest`, and defaults to the
    bundled licenses. Spark broadcasts the digest table if it is small. Returns `doc_id` and:

    - `digest`: the `canonical_digest` of the full text;
    - `license`: the license matching the full text, or null;
    - `notices`: a sorted array of the licenses matching individual lines.

    Null or empty text has a null digest and never matches. Rows are deduplicated by ID and digest,
    including rows with a null ID. If several licenses share a digest, the first by name is
    reported. Other columns are ignored.
    """
    known_licenses = (
        load_bundled_digests(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    digests = (
        compute_license_digests(known_licenses)
        if "text" in known_licenses.columns
        else known_licenses
    )
    digests = digests.groupBy(F.col("digest").alias("unit_digest"))
    digests = materialize(digests.agg(F.min("license").alias("found")))

    # Unit 0 is the full text. Explode the normalized text first so that it is evaluated only once.
    texts = select_id_and_text(docs).select(
        "doc_id", F.explode(F.array(_canonical_lines(F.col("text")))).alias("lines")
    )
    units = texts.withColumn("digest", _digest(F.col("lines"))).select(
        "doc_id",
        "digest",
        F.posexplode(F.split(F.concat_ws("\n", F.lit(""), "lines"), "\n")).alias(
            "unit", "line"
        ),
    )
    is_full_text = F.col("unit") == 0
    unit_digest = F.when(is_full_text, F.col("digest")).otherwise(
        _digest(F.col("line"))
    )
    matches = lookup_join(
        units.withColumn("unit_digest", unit_digest), digests, ["unit_digest"]
    )
    return (
        matches.filter(is_full_text | F.col("found").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.min(F.when(is_full_text, F.col("found"))).alias("license"),
            F.sort_array(F.collect_set(F.when(~is_full_text, F.col("found")))).alias(
                "notices"
            ),
        )
    )


def _build_literal_table(
    spark: SparkSession, value_col: str, rows: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a (`license`, `value_col`) DataFrame from pairs without starting a Python worker."""
    records = json.dumps(
        [{"license": name, value_col: content} for name, content in rows]
    )
    schema = f"array<struct<license: string, {value_col}: string>>"
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(records), schema)))


def _canonical_lines(text: Column) -> Column:
    """Normalize lines to lowercase alphanumerics, dropping copyright lines and list markers."""
    text = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE_PATTERN, "")
    text = F.replace(
        F.regexp_replace(text, _LIST_MARKER_PATTERN, ""), F.lit("&"), F.lit("and")
    )
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]++", "")


def _digest(lines: Column) -> Column:
    text = F.replace(lines, F.lit("\n"), F.lit(""))
    text = F.when(text.contains(_DISCLAIMER_MARKER), _strip_names(text)).otherwise(text)
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.when(lines.rlike(r"[^\n]"), F.sha2(text, 256))


def _strip_names(text: Column) -> Column:
    for pattern, replacement in _NAME_REPLACEMENTS.items():
        text = F.regexp_replace(text, pattern, replacement)
    return text
