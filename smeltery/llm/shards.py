"""Join every word position in a corpus with corpus-wide aggregates.

One Spark row per position would shuffle many times the size of the text. Instead:

1. Documents are hash-partitioned into *shards* of a few megabytes.
2. Each shard reduces its positions to distinct hash keys and sends one packed row to each
   partition (`part`) of the key space.
3. Each key partition aggregates the keys it receives and returns the results to each shard.
4. Each shard is cogrouped with its results, reusing the shuffle from step 1.

As the corpus grows, shards and key partitions grow in number, not in size. A shard emits each key
once regardless of its frequency, so common phrases and large duplicate groups cause no partition
skew. If even one entry per shard would overload a partition, groups of shards are pre-aggregated
in intermediate tasks (*relays*). Every step depends only on its set of input rows, so Spark can
safely retry any of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.files import materialize
from smeltery.llm import compression, packing
from smeltery.llm.arrays import run_offsets, segment_ids
from smeltery.operators.joins import lookup_join

#: Target shard size. A task needs about 20 times this much memory for one shard's arrays.
SHARD_BYTES = 3 << 20

#: Target rows per shard, which limits shards of very short or empty texts.
SHARD_ROWS = 50_000

#: Log2 of the target maximum number of keys per key partition.
PARTITION_SIZE_BITS = 21

#: Maximum fan-in of a task, in shards. Partitions above this limit use tree aggregation.
MAX_SENDERS = 1 << 22

#: Estimated bytes per word, including its separator. Used only for sizing.
_BYTES_PER_WORD = 6

#: Equal-length integer columns by name. A `key` column must be sorted in ascending order.
ColumnArrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class KeySpace:
    """A key is the top `bits` bits of a hash; its top `part_bits` bits are the partition ID."""

    bits: int
    part_bits: int

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> (64 - self.bits)

    def parts(self, keys: np.ndarray) -> np.ndarray:
        return keys >> (self.bits - self.part_bits)


@dataclass(frozen=True)
class ShardAggregation:
    """Defines how a key partition aggregates the entries it receives from shards.

    Entries are grouped by the `by` columns, and every other column is reduced as signed integers
    with its function in `reducers`. `answer` receives the entries, including their `shard`, and
    the aggregated values aligned with them. It returns `shard` and the `gives` columns for all or
    some of the entries, preserving order. `compress` is set by the calling `ShardedCorpus`.
    """

    reducers: Mapping[str, np.ufunc]
    answer: Callable[[ColumnArrays, ColumnArrays], ColumnArrays]
    gives: Sequence[str]
    by: Sequence[str] = ("key",)
    compress: bool = False

    @property
    def takes(self) -> Sequence[str]:
        return (*self.by, *self.reducers)

    def fold(self, entries: ColumnArrays) -> tuple[ColumnArrays, np.ndarray]:
        """Return the aggregated entries in key order and the group index of each input entry."""
        order = np.lexsort([entries[name] for name in reversed(self.by)])
        group_offsets = run_offsets(*(entries[name][order] for name in self.by))
        reduced = {name: entries[name][order[group_offsets[:-1]]] for name in self.by}
        for name, reducer in self.reducers.items():
            reduced[name] = reducer.reduceat(
                entries[name].view(np.int64)[order], group_offsets[:-1]
            )
        group_ids = np.empty_like(order)
        group_ids[order] = segment_ids(np.diff(group_offsets))
        return reduced, group_ids

    def reply(
        self, requests: pa.Table, parent_results: pa.Table | None = None
    ) -> pa.Table:
        """Build the responses for a key partition, or for a relay given its `parent_results`."""
        entries = _unpack_columns(requests, self.compress)
        reduced, group_ids = self.fold(entries)
        totals = (
            reduced
            if parent_results is None
            else _unpack_columns(parent_results, self.compress)
        )
        entry_totals = {
            name: totals[name].view(np.int64)[group_ids] for name in self.reducers
        }
        responses = self.answer(entries, entry_totals)
        part = requests["part"][0].as_py()
        return _pack_columns(
            responses["shard"], part, responses, self.gives, self.compress
        )

    def for_relays(self) -> ShardAggregation:
        """Return a copy of this aggregation that responds with the reduced values themselves."""
        return replace(self, answer=_with_reduced_values, gives=tuple(self.reducers))


def _with_reduced_values(entries: ColumnArrays, folded: ColumnArrays) -> ColumnArrays:
    return {"shard": entries["shard"]} | folded


#: Sums counts within each key partition and returns the corpus-wide `count` of each requested key.
TOTAL_COUNTS_AGG = ShardAggregation(
    {"count": np.add}, _with_reduced_values, gives=("count",)
)


class ShardedCorpus:
    """Rows with `doc_id` and `text`, partitioned into shards. The input size is computed eagerly.

    Rows are assigned to shards by a hash of ID and text. If the duplicates of a single row exceed
    the shard size, `has_hot_row` is set and rows are assigned by input position instead. They are
    then materialized so that a task retry cannot change the assignment.

    With `compress`, texts, keys and results are all compressed before they are shuffled.
    """

    def __init__(
        self, docs: DataFrame, shard_bytes: int = SHARD_BYTES, compress: bool = False
    ):
        row_hash = F.xxhash64("doc_id", "text")
        duplicate_stats = docs.groupBy(row_hash).agg(
            F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")
        )
        is_hot = F.expr(f"rows > {SHARD_ROWS} OR bytes - bytes / rows > {shard_bytes}")
        stats = duplicate_stats.agg(
            F.sum("rows"), F.sum("bytes"), F.bool_or(is_hot)
        ).first()
        num_rows = stats[0] or 0
        self._bytes = stats[1] or 0
        self.has_hot_row = bool(stats[2])

        self._at_least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._count = math.ceil(
            max(self._at_least, self._bytes / shard_bytes, num_rows / SHARD_ROWS)
        )
        shard_hash = (
            F.xxhash64(F.monotonically_increasing_id())
            if self.has_hot_row
            else row_hash
        )
        sharded_docs = docs.withColumn("shard", F.pmod(shard_hash, F.lit(self._count)))
        self._rows = materialize(sharded_docs) if self.has_hot_row else sharded_docs
        self._compress = compress
        if compress:
            compress_udf = F.arrow_udf(compression.compress_texts, "binary")
            self._rows = self._rows.withColumn("text", compress_udf("text"))

    def key_space(self, spare_bits: int, keys_per_word: int = 1) -> KeySpace:
        """Return a key space sized so that about one key in `2 ** spare_bits` collides."""
        size_bits = (keys_per_word * self._bytes // _BYTES_PER_WORD).bit_length()
        part_bits = max(self._at_least.bit_length(), size_bits - PARTITION_SIZE_BITS)
        return KeySpace(
            min(64, part_bits + PARTITION_SIZE_BITS + spare_bits), part_bits
        )

    def ask(
        self,
        extract_keys: Callable[..., ColumnArrays],
        key_space: KeySpace,
        aggregation: ShardAggregation,
        shard_results: DataFrame | None = None,
    ) -> DataFrame:
        """Shuffle each shard's keys to their partitions and return the aggregates for `apply`.

        `extract_keys` receives the same arguments as the function passed to `apply`.
        """
        aggregation = replace(aggregation, compress=self._compress)

        def build_requests(docs: pa.Table, *results: ColumnArrays) -> pa.Table:
            columns = extract_keys(docs, *results)
            shard = docs["shard"][0].as_py()
            parts = key_space.parts(columns["key"])
            return _pack_columns(
                shard, parts, columns, aggregation.takes, aggregation.compress
            )

        return _aggregate_requests(
            self.apply(
                build_requests, _packed_schema(aggregation.takes), shard_results
            ),
            self._count,
            aggregation,
        )

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        shard_results: DataFrame | None = None,
    ) -> DataFrame:
        """Call `func` with each shard's rows and, if provided, its `shard_results` in key order."""
        compress = self._compress

        def decompress_docs(docs: pa.Table) -> pa.Table:
            if not compress:
                return docs
            texts = compression.decompress_texts(docs["text"])
            return docs.set_column(docs.column_names.index("text"), "text", texts)

        def apply_to_shard(docs: pa.Table) -> pa.Table:
            return func(decompress_docs(docs))

        def apply_with_results(docs: pa.Table, results: pa.Table) -> pa.Table:
            return func(
                decompress_docs(docs),
                _unpack_columns(results.sort_by("part"), compress),
            )

        # toDF gives the columns new expression IDs, which avoids an ambiguous self-join error.
        shards = self._rows.toDF(*self._rows.columns).groupBy("shard")
        if shard_results is None:
            return shards.applyInArrow(apply_to_shard, schema)
        return shards.cogroup(shard_results.groupBy("shard")).applyInArrow(
            apply_with_results, schema
        )


def _aggregate_requests(
    requests: DataFrame, senders: int, aggregation: ShardAggregation
) -> DataFrame:
    """Aggregate requests from `senders` shards, with at most `MAX_SENDERS` shards per group."""

    def build_responses(rows: pa.Table) -> pa.Table:
        return aggregation.reply(rows)

    def aggregate_directly(rows: DataFrame) -> DataFrame:
        return rows.groupBy("part").applyInArrow(
            build_responses, _packed_schema(aggregation.gives)
        )

    if senders <= MAX_SENDERS:
        return aggregate_directly(requests)
    requests = materialize(requests)
    hot_parts = materialize(
        requests.groupBy("part").count().filter(F.col("count") > MAX_SENDERS)
    )
    regular, skewed = (
        lookup_join(requests, hot_parts, ["part"], how)
        for how in ("left_anti", "left_semi")
    )
    return aggregate_directly(regular).union(
        _tree_aggregate(skewed, math.ceil(senders / MAX_SENDERS), aggregation)
    )


def _tree_aggregate(
    requests: DataFrame, count: int, aggregation: ShardAggregation
) -> DataFrame:
    """Pre-aggregate requests in `count` relays, merge the partials, and respond to each shard."""

    def pre_aggregate(rows: pa.Table) -> pa.Table:
        reduced, _ = aggregation.fold(
            _unpack_columns(rows.drop_columns("relay"), aggregation.compress)
        )
        relay = rows["relay"][0].as_py()
        part = rows["part"][0].as_py()
        return _pack_columns(
            relay, part, reduced, aggregation.takes, aggregation.compress
        )

    def build_responses(rows: pa.Table, parent_results: pa.Table) -> pa.Table:
        return aggregation.reply(rows.drop_columns("relay"), parent_results)

    def group_by_relay() -> GroupedData:
        rows = requests.withColumn("relay", F.col("shard") % count)
        return rows.toDF(*rows.columns).groupBy("part", "relay")

    partials = group_by_relay().applyInArrow(
        pre_aggregate, _packed_schema(aggregation.takes)
    )
    parent_results = _aggregate_requests(
        partials, count, aggregation.for_relays()
    ).groupBy("part", "shard")
    return (
        group_by_relay()
        .cogroup(parent_results)
        .applyInArrow(build_responses, _packed_schema(aggregation.gives))
    )


def _packed_schema(names: Sequence[str]) -> str:
    return ", ".join(
        ["shard long", "part long", *(f"`{name}` binary" for name in names)]
    )


def _pack_columns(
    shard: np.ndarray | int,
    part: np.ndarray | int,
    columns: ColumnArrays,
    names: Sequence[str],
    compress: bool,
) -> pa.Table:
    pack = compression.pack if compress else packing.pack
    shard, part = (
        np.broadcast_to(ids, len(columns[names[0]])) for ids in (shard, part)
    )
    offsets = run_offsets(shard, part)
    routing_columns = {
        "shard": shard[offsets[:-1]],
        "part": part[offsets[:-1]].astype(np.int64),
    }
    return pa.table(
        routing_columns
        | {name: pack(columns[name], offsets, name == "key") for name in names}
    )


def _unpack_columns(rows: pa.Table, compress: bool) -> ColumnArrays:
    unpack = compression.unpack if compress else packing.unpack
    columns = {}
    for name in rows.column_names[2:]:
        columns[name], offsets = unpack(rows[name], name == "key")
    return columns | {"shard": np.repeat(rows["shard"].to_numpy(), np.diff(offsets))}
