"""Exact Jaccard self-join on word shingles, and grouping of the resulting near duplicates.

1. Compute each shingle's document frequency, which determines its sort order and frequency class.
2. Generate signatures with `combinations`. A document whose prefix contains only unique shingles
   cannot match and is pruned, as most are. Identical sets are deduplicated to one representative.
3. Assign representatives that share a signature to the same candidate *pool*. Near duplicates share
   many signatures but few pools, so a text is shuffled a few times, not once per candidate pair.
4. Verify each pool exactly, in tiles of bounded size. For grouping, a tile emits one row per
   document instead of one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.files import materialize
from smeltery.llm.arrays import build_list_array, run_offsets, segment_sums
from smeltery.llm.combinations import CombinationPrefixScheme
from smeltery.llm.documents import select_id_and_text, only, exclude_documents
from smeltery.llm.shards import TOTAL_COUNTS_AGG, ColumnArrays, KeySpace, ShardedCorpus
from smeltery.llm.shingles import ShingleSets, intersection_sizes
from smeltery.operators.components import connected_components
from smeltery.operators.joins import lookup_join
from smeltery.operators.spreading import hash_repartition

#: Pools are split into blocks of about this many documents or shingles; a tile is a pair of blocks.
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 400_000

_SIGNATURES_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, text string,"
    " signatures array<struct<signature long, indexed boolean>>"
)


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are split on whitespace, with ASCII letters lowercased. A text with fewer than
    `shingle_words` words is one shingle; a null or empty text has none and never matches. Rows with
    a null id never match either. Rows that share an id are treated as one document: they are
    returned separately but assigned to the same group. Other columns are ignored.

    A shingle whose document frequency exceeds k of the `class_limits` is indexed in combinations of
    k + 1. The limits only affect performance. Signatures are computed eagerly on construction.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        shingle_words: int = 5,
        threshold: float = 0.8,
        class_limits: Sequence[int] = (8, 256),
    ):
        if (
            shingle_words < 1
            or not 0 < threshold <= 1
            or min(class_limits, default=1) < 1
        ):
            raise ValueError(
                "shingle_words and class_limits start at 1; threshold is in (0, 1]"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        shards = ShardedCorpus(select_id_and_text(docs))
        # Key collisions only overestimate shingle frequencies, so short keys are safe.
        key_space = shards.key_space(spare_bits=10)
        prefix_scheme = CombinationPrefixScheme(
            exact_threshold, tuple(sorted(class_limits))
        )
        generator = _SignatureGenerator(shingle_words, key_space, prefix_scheme)
        frequencies = shards.ask(generator.count_shingles, key_space, TOTAL_COUNTS_AGG)
        self._verifier = _CandidateVerifier(shingle_words, exact_threshold)
        self._signed = materialize(
            shards.apply(generator.sign, _SIGNATURES_SCHEMA, frequencies)
        )
        self._candidates = self._signed.filter("digest IS NOT NULL")
        classes = self._candidates.groupBy("digest")
        self._classes = materialize(
            classes.agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
        )
        if shards.has_hot_row:
            # Representatives are selected by id, so all their duplicates would land in one tile.
            self._candidates = materialize(
                self._candidates.dropDuplicates(["doc_id", "digest"])
            )

    def members(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and equivalence class of identical shingle sets.

        `class_id` is the smallest id in the class and `copies` is its row count.
        """
        rows = self._signed.select("doc_id", "n_shingles", "digest")
        singletons = rows.filter("digest IS NULL").withColumns(
            {"class_id": F.col("doc_id"), "copies": F.lit(1)}
        )
        class_members = lookup_join(
            rows.filter("digest IS NOT NULL"), self._classes, ["digest"]
        )
        return class_members.unionByName(singletons).drop("digest")

    def pairs(self) -> DataFrame:
        """Return each pair of similar classes once: `class_id`, `other_class_id` and `jaccard`."""
        schema = "class_id long, other_class_id long, jaccard double"
        return self._verify(self._verifier.pairs, schema)

    def groups(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles`, `component_id` and `n_links`.

        `component_id` is the smallest id in the row's connected component. `n_links` counts the
        other rows that are similar to this one, including exact duplicates.
        """
        schema = "digest binary, class_id long, reaches long, links long"
        summaries = materialize(self._verify(self._verifier.summaries, schema))
        link_counts = summaries.groupBy("digest").agg(F.sum("links").alias("links"))
        rows = self._signed.select("doc_id", "n_shingles", "digest")
        classes = lookup_join(self._classes, link_counts, ["digest"])
        candidates = materialize(
            lookup_join(rows.filter("digest IS NOT NULL"), classes, ["digest"])
        )
        edges = summaries.select("class_id", "reaches").union(
            candidates.select("doc_id", "class_id")
        )
        all_rows = candidates.unionByName(
            rows.filter("digest IS NULL"), allowMissingColumns=True
        )
        return lookup_join(
            all_rows, connected_components(edges), {"doc_id": "node"}
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        )

    def _pools(self) -> DataFrame:
        """Assign sets to `pools` so that any two sharing an indexed signature also share a pool."""
        representatives = only(
            self._candidates, self._classes.selectExpr("class_id AS doc_id")
        )
        postings = representatives.select(
            _set_id(), "n_shingles", F.inline("signatures")
        )
        owners = (
            postings.groupBy("signature")
            .agg(
                F.min("set_id").alias("owner"),
                (F.max("indexed") & (F.max("set_id") > F.min("set_id"))).alias(
                    "matched"
                ),
            )
            .filter("matched")
        )
        matches = lookup_join(postings, owners, ["signature"], "inner")
        set_owners = materialize(
            matches.select("set_id", "n_shingles", "owner").distinct()
        )
        # A signature's pool id is the smallest owner across all of its owner's matched signatures.
        owner_pools = set_owners.groupBy("set_id").agg(F.min("owner").alias("pool"))
        set_pools = lookup_join(
            set_owners, owner_pools.toDF("owner", "pool"), ["owner"]
        )
        return set_pools.groupBy("set_id", "n_shingles").agg(
            F.collect_set("pool").alias("pools")
        )

    def _verify(
        self, verify_fn: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Partition each pool into tiles and apply `verify_fn` to batches of complete tiles."""
        assignments = materialize(self._pools()).withColumn("pool", F.explode("pools"))
        n_blocks = F.greatest(
            F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES
        )
        pools = assignments.groupBy("pool").agg(F.ceil(n_blocks).alias("blocks"))
        classes = self._classes.select(_set_id(), "*")
        assignments = materialize(
            lookup_join(lookup_join(assignments, pools, ["pool"]), classes, ["set_id"])
        )
        assigned_docs = only(
            self._candidates, assignments.selectExpr("class_id AS doc_id")
        )
        texts = assigned_docs.selectExpr("doc_id AS class_id", "digest", "text")
        total_shingles = (
            assignments.agg(F.sum(F.col("n_shingles") * F.col("blocks"))).first()[0]
            or 0
        )
        n_partitions = int(
            assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_batches = max(n_partitions, total_shingles // BLOCK_SHINGLES)
        tiles = (
            lookup_join(assignments, texts, ["class_id", "digest"], "inner")
            .withColumn("block", F.expr("pmod(xxhash64(set_id), blocks)"))
            .withColumn("partner", F.expr("explode(sequence(0, blocks - 1))"))
            .selectExpr(
                *("pool", "set_id", "digest", "class_id", "copies", "text"),
                "least(block, partner) * blocks + greatest(block, partner) AS tile",
                "block <= partner AS on_left",
                "block >= partner AS on_right",
                "filter(pools, other -> other < pool) AS earlier_pools",
            )
            .withColumn("batch", F.pmod(F.xxhash64("pool", "tile"), F.lit(n_batches)))
        )

        def verify_batch(rows: pa.Table) -> pa.Table:
            return verify_fn(_sort_and_deduplicate_tiles(rows))

        return (
            hash_repartition(tiles, ["batch"])
            .groupBy("batch")
            .applyInArrow(verify_batch, schema)
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each group of `JaccardJoin(docs, **options)`.

    Rows with the same id and text are deduplicated. Rows with no words or a null id are all kept.
    """
    groups = JaccardJoin(docs, **options).groups()
    matched = groups.filter("component_id < doc_id OR n_links > 0")
    matched = materialize(matched.groupBy("doc_id", "component_id").count())
    duplicate_roots = matched.filter("component_id = doc_id AND count > 1")
    unique_docs = exclude_documents(
        docs, matched.filter("component_id < doc_id OR count > 1")
    )
    if duplicate_roots.isEmpty():
        return unique_docs
    return unique_docs.union(
        only(docs, duplicate_roots).dropDuplicates(["doc_id", "text"])
    )


@dataclass(frozen=True)
class _SignatureGenerator:
    """Counts shingles and generates signatures for one shard of documents."""

    shingle_words: int
    space: KeySpace
    prefixes: CombinationPrefixScheme

    def count_shingles(self, docs: pa.Table) -> ColumnArrays:
        tokens = ShingleSets.of(docs["text"], self.shingle_words).tokens
        keys, counts = np.unique(self.space.keys(tokens), return_counts=True)
        return {"key": keys, "count": counts}

    def sign(self, docs: pa.Table, counted: ColumnArrays) -> pa.Table:
        """Return each row's shingle count, plus the digest, text and signatures of candidates."""
        sets = ShingleSets.of(docs["text"], self.shingle_words)
        _, key_indices = np.unique(self.space.keys(sets.tokens), return_inverse=True)
        frequencies = counted["count"].view(np.int64)[key_indices]
        n_unshared = segment_sums(frequencies == 1, sets.offsets)
        is_candidate = (sets.sizes > 0) & (
            n_unshared <= self.prefixes.may_lack(sets.sizes)
        )
        is_candidate &= docs["doc_id"].is_valid().to_numpy()

        token_mask = np.repeat(is_candidate, sets.sizes)
        signatures = self.prefixes.sign(
            sets.tokens[token_mask], frequencies[token_mask], sets.sizes[is_candidate]
        )
        order = np.lexsort((~signatures.indexed, signatures.values, signatures.sets))
        order = order[
            run_offsets(signatures.sets[order], signatures.values[order])[:-1]
        ]
        signature_structs = pa.StructArray.from_arrays(
            [signatures.values[order].view(np.int64), signatures.indexed[order]],
            ["signature", "indexed"],
        )
        row_indices = np.flatnonzero(is_candidate)[signatures.sets[order]]
        digests = [
            sets.digest(row) if selected else None
            for row, selected in enumerate(is_candidate)
        ]
        columns = {
            "doc_id": docs["doc_id"],
            "n_shingles": sets.sizes,
            "digest": pa.array(digests, pa.binary()),
            "text": pc.if_else(is_candidate, docs["text"], None),
            "signatures": build_list_array(signature_structs, row_indices, len(docs)),
        }
        return pa.table(columns)


class _BatchLinks(NamedTuple):
    """Row indices and Jaccard similarities of the matching pairs in a batch."""

    one: np.ndarray
    other: np.ndarray
    jaccard: np.ndarray


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies the candidate pairs in one batch of tiles by exact Jaccard similarity."""

    shingle_words: int
    threshold: Fraction

    def pairs(self, rows: pa.Table) -> pa.Table:
        src, dst, jaccard = map(np.concatenate, zip(*self._links_by_tile(rows)))
        pair_ids = np.sort(rows["class_id"].to_numpy()[np.stack([src, dst])], axis=0)
        return pa.table(
            {"class_id": pair_ids[0], "other_class_id": pair_ids[1], "jaccard": jaccard}
        )

    def summaries(self, rows: pa.Table) -> pa.Table:
        """Return each matched row's count of similar documents and its root class in the batch."""
        copies = rows["copies"].to_numpy()
        ids = rows["class_id"].to_numpy()
        n_links = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for src, dst, _ in self._links_by_tile(rows):
            np.add.at(n_links, src, copies[dst])
            np.add.at(n_links, dst, copies[src])
            _union_components(roots, src, dst)
        columns = {
            "digest": rows["digest"],
            "class_id": ids,
            "reaches": ids[roots],
            "links": n_links,
        }
        return pa.table(columns).filter(n_links > 0)

    def _links_by_tile(self, rows: pa.Table) -> Iterator[_BatchLinks]:
        sets = ShingleSets.of(rows["text"], self.shingle_words)
        on_left = rows["on_left"].to_numpy()
        on_right = rows["on_right"].to_numpy()
        earlier_pools = rows["earlier_pools"].combine_chunks()
        for start, end in pairwise(
            run_offsets(rows["pool"].to_numpy(), rows["tile"].to_numpy())
        ):
            tile = sets.between(start, end)
            pools = earlier_pools[start:end]
            left = np.flatnonzero(on_left[start:end])
            right = np.flatnonzero(on_right[start:end])
            intersection = tile.intersections(left, right)
            union = tile.sizes[left, None] + tile.sizes[right] - intersection
            is_match = (
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            )
            if on_left[start] and on_right[start]:
                is_match &= left[:, None] < right
            # A pair that shares several pools is only counted in the first.
            pool_sets = pools.flatten().to_numpy(), pools.value_lengths().to_numpy()
            src, dst = np.nonzero(
                is_match & (intersection_sizes(*pool_sets, left, right) == 0)
            )
            jaccard = intersection[src, dst] / union[src, dst]
            yield _BatchLinks(start + left[src], start + right[dst], jaccard)


def _set_id() -> Column:
    """Return a compact set id. `class_id` is not unique: rows sharing an id may differ in text."""
    return F.xxhash64("digest").alias("set_id")


def _sort_and_deduplicate_tiles(rows: pa.Table) -> pa.Table:
    """Sort rows by tile and id, dropping duplicates of each set's representative within a tile."""
    keys = ["pool", "tile", "class_id", "set_id"]
    rows = rows.sort_by([(name, "ascending") for name in keys])
    return rows.take(run_offsets(*(rows[name].to_numpy() for name in keys))[:-1])


def _union_components(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Run union-find in place, mapping each edge endpoint to its component's smallest row index."""
    endpoints = np.union1d(one, other)
    while (unmerged := roots[one] != roots[other]).any():
        one, other = one[unmerged], other[unmerged]
        lower, higher = np.sort([roots[one], roots[other]], axis=0)
        np.minimum.at(roots, higher, lower)
        while (roots[roots[endpoints]] != roots[endpoints]).any():
            roots[endpoints] = roots[roots[endpoints]]
