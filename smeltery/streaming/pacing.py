"""Split a backlog into multiple micro-batches, regardless of its file count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from smeltery.files import Location
from smeltery.sources.bronze import BronzeSource, FeedLike
from smeltery.streaming.flows import append_stream
from smeltery.tables import AppendTable

#: Small enough that a batch of chunks is spread across many tasks.
ROWS_PER_CHUNK = 250_000


def stream_in_batches(
    source: BronzeSource, feed: FeedLike, num_batches: int, staging_dir: Location
) -> DataFrame:
    """Stream the feed, rate-limited to deliver its current rows in `num_batches` or one more.

    File streams read whole files, so a feed with fewer than `num_batches` files is first rewritten
    as smaller files under `staging_dir`. Later runs keep using that staging table.
    """
    feed_df = source.read(feed)
    staging_table = AppendTable(staging_dir / feed.name)
    if not staging_table.exists() and len(feed_df.inputFiles()) >= num_batches:
        return source.stream(feed, _files_per_batch(feed_df, num_batches))

    def limit_records_per_file(batch_df: DataFrame) -> DataFrame:
        # The stream has its own session, so this setting does not outlive it.
        limit = min(math.ceil(feed_df.count() / num_batches), ROWS_PER_CHUNK)
        batch_df.sparkSession.conf.set("spark.sql.files.maxRecordsPerFile", limit)
        return batch_df

    stream = source.stream(feed)
    append_stream(stream, staging_table.create(stream.schema), limit_records_per_file)
    return staging_table.stream(_files_per_batch(staging_table.read(), num_batches))


def _files_per_batch(df: DataFrame, num_batches: int) -> int | None:
    if num_batches == 1:
        return None
    num_files = len(df.inputFiles())
    target_size = math.ceil(num_files / num_batches)
    max_size = (num_files - 1) // (num_batches - 1)
    return max(min(target_size, max_size), 1)
