"""Per-feed landing folders for the CSV files exported by source systems.

Several tasks may write one export in chunks: `NAME`, `NAME~000001~piece.csv` and so on, in the same
folder. Each chunk is a plain CSV file with a header. `NAME` lands last, and all chunks are always
read in the same batch. A row's `source_path` identifies its chunk, while `file_name` and `line_no`
refer to the export as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import suppress
from functools import cached_property
from itertools import count, takewhile
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from smeltery.files import Location
from smeltery.functions.cleansing import replace_text, strip_prefix
from smeltery.functions.columns import row_index_in_partition
from smeltery.functions.csv_text import parse_header
from smeltery.tables.append import ANY_FILE_AGE

#: Columns that identify a line's source file and position.
LINEAGE_COLUMNS = ("file_name", "line_no", "source_path")

MIN_SPLIT_BYTES = 4 * 1024 * 1024
MAX_SPLIT_BYTES = 128 * 1024 * 1024

#: Metadata is under 1 KB per split, so only terabyte-scale batches have too much to broadcast.
MAX_BROADCAST_SPLITS = 50_000

_CHUNK_SUFFIX = "~piece.csv"
_CHUNK_SUFFIX_PATTERN = r"~\d+~piece\.csv$"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Spark skips or cannot open files with these names, so they are percent-encoded and prefixed.
_UNREADABLE_NAME_PATTERN = re.compile(r"^[._]|^escaped~|:|\._COPYING_$")
_ESCAPE_PREFIX = "escaped~"


class LandingFolder:
    """A feed's landed CSV files: UTF-8, with a header line followed by one record per line."""

    def __init__(self, location: Location, min_split_bytes: int = MIN_SPLIT_BYTES):
        self.location = location
        self._min_split_bytes = min_split_bytes

    def receive(self, name: str, chunks: Sequence[Location], arrived_at: float) -> None:
        """Move a file's chunks into this folder, unless the file has already landed."""
        if _UNREADABLE_NAME_PATTERN.search(name) or name.endswith(_CHUNK_SUFFIX):
            name = _ESCAPE_PREFIX + quote(name, safe="").replace("~", "%7E")
        if (self.location / name).exists():
            return
        # File streams process files in modification time order.
        chunks[0].set_modified(arrived_at)
        for index, chunk in reversed(list(enumerate(chunks))):
            with suppress(FileExistsError):
                chunk.publish_as(self._piece(name, index))

    def new_files(self, files_per_batch: int) -> DataFrame:
        """Stream the `name` of each new file, oldest first, without opening any files.

        For a file in a subfolder, `name` is its path relative to this folder.
        """
        reader = self.location.spark.readStream
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=ANY_FILE_AGE
        )
        return self._files(reader).select("name")

    def first_file(self) -> str:
        """Return the name of the oldest non-empty file, breaking ties by ascending name."""
        files = self._files(self.location.spark.read)
        return files.orderBy("modificationTime", "name").first()["name"]

    def header(self, name: str) -> list[str]:
        """Return the column names from a file's header line."""
        lines = self.location.spark.read.text((self.location / name).pattern)
        first_split = lines.filter("_metadata.file_block_start = 0")
        return first_split.select(parse_header("value")).first()[0]

    def data_lines(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        """Read the files' non-empty data lines with `line_text`, `header` and `LINEAGE_COLUMNS`.

        Files are read in parallel splits without sorting their text. Line numbers and headers
        come from an initial counting pass, which is skipped for a single small file.

        This changes the file split settings of `spark`, so pass a stream's private session.
        """
        paths = [chunk for name in names for chunk in self._pieces(name)]
        size = sum(path.size() for path in paths)
        cores = spark.sparkContext.defaultParallelism
        split_bytes = min(
            max(size // cores + 1, self._min_split_bytes), MAX_SPLIT_BYTES
        )
        lines = _read_splits(spark, paths, split_bytes)

        if (
            len(paths) == 1
            and size <= split_bytes
            and names[0].lower().endswith(".csv")
        ):
            lines = (
                lines.withColumn("lines_before", F.lit(0))
                .withColumn("export", F.lit(paths[0].uri))
                .withColumn("header", F.lit(paths[0].read_first_line()))
                .withColumns(self._name_and_header)
            )
        else:
            splits = _get_split_metadata(lines).withColumns(self._name_and_header)
            if size // split_bytes + len(paths) <= MAX_BROADCAST_SPLITS:
                splits = F.broadcast(splits)
            lines = lines.join(splits, ["source_path", "split_start"])

        numbered_df = lines.withColumn("line_no", F.expr("lines_before + place + 1"))
        data_df = numbered_df.filter("split_start + place > 0 AND line_text != ''")
        # Coalesce so that many small input files do not produce as many small output files.
        num_partitions = max(cores, size // split_bytes)
        return (
            data_df.coalesce(num_partitions) if len(names) > num_partitions else data_df
        )

    @cached_property
    def _name_and_header(self) -> dict[str, Column]:
        """Expressions that derive `file_name` from the `export` path and parse `header`."""
        name = F.url_decode(
            replace_text(F.substring_index("export", "/", -1), "+", "%2B")
        )
        unescaped = F.try_url_decode(strip_prefix(name, len(_ESCAPE_PREFIX)))
        return {
            "file_name": F.coalesce(
                F.when(name.startswith(_ESCAPE_PREFIX), unescaped), name
            ),
            "header": parse_header("header"),
        }

    def _files(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """List each file's `name` and `modificationTime`, excluding chunks after the first."""
        depth = self.location.path.count("/") + 1
        return (
            reader.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .options(
                recursiveFileLookup=True,
                pathGlobFilter=_glob_excluding_suffix(_CHUNK_SUFFIX),
            )
            .load(self.location.make_folder().pattern)
            .select(
                F.split("path", "/", limit=depth + 1)[depth].alias("name"),
                "modificationTime",
            )
        )

    def _piece(self, name: str, index: int) -> Location:
        return self.location / (f"{name}~{index:06d}{_CHUNK_SUFFIX}" if index else name)

    def _pieces(self, name: str) -> list[Location]:
        extra_chunks = (self._piece(name, index) for index in count(1))
        return [self._piece(name, 0), *takewhile(Location.exists, extra_chunks)]


def _glob_excluding_suffix(suffix: str) -> str:
    """Build a glob for names not ending in `suffix`: those that differ from it or are shorter."""
    mismatched = [
        f"*[^{suffix[index]}]{suffix[index + 1 :]}" for index in range(len(suffix))
    ]
    shorter = [suffix[index:] for index in range(1, len(suffix))]
    return "{" + ",".join(mismatched + shorter) + "}"


def _read_splits(
    spark: SparkSession, paths: Sequence[Location], split_bytes: int
) -> DataFrame:
    """Read each line with its `source_path`, `split_start` and index in the split (`place`)."""
    # Setting the file open cost to the partition size gives each task exactly one split, and keeps
    # split boundaries identical across scans regardless of the current executor count.
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    spark.conf.unset("spark.sql.files.maxPartitionNum")
    text_df = spark.read.text([path.pattern for path in paths])
    return text_df.selectExpr(
        "value AS line_text",
        "_metadata.file_path AS source_path",
        "_metadata.file_block_start AS split_start",
    ).withColumn("place", row_index_in_partition())


def _get_split_metadata(lines: DataFrame) -> DataFrame:
    """Return the export path, header line and number of preceding lines for each split."""
    splits = lines.groupBy("source_path", "split_start").agg(
        F.regexp_replace("source_path", _CHUNK_SUFFIX_PATTERN, "").alias("export"),
        F.expr("count(*) AS line_count"),
        F.expr(
            "get(collect_list(line_text) FILTER (WHERE place = 0), 0) AS first_line"
        ),
    )
    export_window = "(PARTITION BY export ORDER BY source_path, split_start)"
    repeated_header = "int(split_start = 0 AND source_path != export)"
    return splits.selectExpr(
        "source_path",
        "split_start",
        "export",
        f"first(first_line) OVER {export_window} AS header",
        f"sum(line_count - {repeated_header}) OVER {export_window} - line_count AS lines_before",
    )
