"""Query CSV files archived as a table of lines, or restore them to landing folders."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import Location, materialize
from smeltery.functions.csv_text import parse_header
from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import first_per_key
from smeltery.session import run_in_parallel
from smeltery.sources.landing import LandingFolder

ARCHIVE_SCHEMA = "feed string, file_name string, line_no bigint, line_text string"
FILE_KEY = ("feed", "file_name")

#: Maximum lines of one file written per task, so that a very large file does not cause skew.
LINES_PER_CHUNK = 250_000


def read_archive(
    spark: SparkSession, data_dir: str, feed_name: str | None = None
) -> DataFrame:
    """Read the `landing_lines` table from `data_dir`, optionally filtered to one feed."""
    table = Location(spark, data_dir) / "landing_lines.parquet"
    archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(table.pattern)
    return archive.filter(F.col("feed") == feed_name) if feed_name else archive


def extract_headers(archive: DataFrame) -> DataFrame:
    """Return one row per archived file with its parsed `header` and `header_line` number."""
    return materialize(
        _get_first_lines(archive).select(
            *FILE_KEY,
            F.col("line_no").alias("header_line"),
            parse_header("line_text").alias("header"),
        )
    )


def extract_data_lines(archive: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-empty lines after each file's header, joined with that `header`."""
    lines = lookup_join(archive, headers, FILE_KEY, "inner")
    return lines.filter("line_no > header_line AND line_text != ''")


@dataclass(frozen=True)
class StagedFile:
    """A CSV file that is fully written but not yet visible in its landing folder."""

    name: str
    pieces: Location
    destination: LandingFolder
    arrived_at: float

    def land(self) -> None:
        """Publish the file atomically to its landing folder. No-op if it has already landed."""
        folders = self.pieces.partitions().values()
        chunks = [folder / part for folder in folders for part in folder.names()]
        self.destination.receive(self.name, chunks, self.arrived_at)


@contextmanager
def staged_files(
    archive: DataFrame, landing: Location, lines_per_piece: int = LINES_PER_CHUNK
) -> Iterator[list[StagedFile]]:
    """Write archived lines to staged CSV files and yield them in name order, ready to land."""
    staging = (landing / "_staging").new_child("files")
    chunk_key = (*FILE_KEY, "piece")
    (
        _split_into_chunks(archive, lines_per_piece)
        .repartition(*chunk_key)
        .sortWithinPartitions(*chunk_key, "line_no")
        .select(*chunk_key, "line_text")
        .write.partitionBy(*chunk_key)
        .option("maxRecordsPerFile", 0)
        .text(staging.path, compression="none")
    )
    try:
        files = []
        for feed_name, feed_folder in staging.partitions().items():
            destination = LandingFolder(landing / feed_name)
            files += [(*file, destination) for file in feed_folder.partitions().items()]
        base_time = time.time() - len(files)
        yield [StagedFile(*file, base_time + index) for index, file in enumerate(files)]
    finally:
        staging.discard()


def land_files(
    archive: DataFrame, landing: Location, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Restore archived files to `landing/<feed>/<file_name>`, in name order within each feed."""

    def land_in_order(files: list[StagedFile]) -> None:
        for file in files:
            file.land()

    with staged_files(archive, landing, lines_per_piece) as staged:
        by_feed = [
            list(files) for _, files in groupby(staged, lambda file: file.destination)
        ]
        run_in_parallel(landing.spark, land_in_order, by_feed)


def _split_into_chunks(archive: DataFrame, lines_per_piece: int) -> DataFrame:
    """Assign each line a chunk ID (`piece`) and repeat a file's header in its later chunks."""
    chunk_index = F.greatest(F.floor(F.col("line_no") / lines_per_piece), F.lit(0))
    lines = archive.withColumn("piece", F.lpad(chunk_index, 19, "0"))
    if archive.filter(F.col("line_no") >= lines_per_piece).isEmpty():
        return lines
    starts = lines.groupBy(*FILE_KEY, "piece").agg(F.min("line_no").alias("start"))
    headers = lookup_join(starts, _get_first_lines(archive), FILE_KEY, "inner").filter(
        "start > line_no"
    )
    return lines.unionByName(headers.drop("start"))


def _get_first_lines(archive: DataFrame) -> DataFrame:
    # Filter up to the highest header line number (usually the first line) to keep the sort small.
    max_header_line = (
        archive.groupBy(*FILE_KEY)
        .agg(F.min("line_no").alias("start"))
        .agg(F.max("start"))
    )
    header_candidates = archive.filter(F.col("line_no") <= max_header_line.scalar())
    return first_per_key(header_candidates, FILE_KEY, ["line_no"])
