"""Test CSV parsing, rescued data handling and schema inference.

The malformed lines and values here are synthetic.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.functions.csv_text import parse_header, split_fields
from smeltery.sources.records import RecordParser, infer_schema, promote_rescued
from tests.support import assert_rows, make_df, collect_tuples

SCHEMA = "id int, amount double, day date, note string"


def data_lines(spark, header: str, *lines: str) -> DataFrame:
    df = make_df(spark, "line_text string", zip(lines))
    return df.withColumn("header", parse_header(F.lit(header)))


def parse(spark, header: str, *lines: str, layout: str = SCHEMA) -> DataFrame:
    return RecordParser(StructType.fromDDL(layout)).parse(
        data_lines(spark, header, *lines)
    )


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(3)

    def to_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()

    def make_field() -> str:
        return "".join(rng.choices('"",,a \\$1é😀\t\u2028', k=rng.randint(0, 6)))

    records = [[make_field() for _ in range(rng.randint(1, 5))] for _ in range(2000)]
    records.append(['"x",' * 100_000, "end"])
    lines_df = make_df(spark, "line string", zip(map(to_csv_line, records)))
    assert_rows(lines_df.select(split_fields("line")), zip(records))


@pytest.mark.parametrize(
    ("header", "line", "record", "rescued"),
    [
        (
            "id,amount,day,note",
            "+07,1e3,2024-02-29, x",
            (7, 1e3, date(2024, 2, 29), " x"),
            None,
        ),
        ('"NOTE",Id', '"a,""b""",1', (1, None, None, 'a,"b"'), None),
        ("\ufeffid,note", '1,""', (1, None, None, None), None),
        ("id,amount,day,note", "1", (1, None, None, None), None),
        ("id,amount", '1,"12,50"', (1, None, None, None), '{"amount":"12,50"}'),
        ("id,Extra", "1,é\\", (1, None, None, None), '{"extra":"é\\\\"}'),
        ("id,id", "1,2,,{4}", (1, None, None, None), '{"_c1":"2","_c3":"{4}"}'),
        ("id,id", ",2", (None, None, None, None), '{"_c1":"2"}'),
        (
            "day,amount,id",
            "2026-02-30,1e999,2147483648",
            (None, None, None, None),
            '{"day":"2026-02-30","amount":"1e999","id":"2147483648"}',
        ),
        (
            "id,amount,day",
            " 1,NaN,2026-2-3",
            (None, None, None, None),
            '{"id":" 1","amount":"NaN","day":"2026-2-3"}',
        ),
    ],
)
def test_maps_fields_by_name_and_rescues_schema_mismatches(
    spark, header, line, record, rescued
):
    assert collect_tuples(parse(spark, header, line)) == [(*record, rescued)]


def test_line_with_malformed_quotes_yields_one_row(spark):
    lines = ['1,"open', '2,a"b', '3,"a"b,c', '"', '4,"""']
    assert parse(spark, "id,note", *lines).count() == len(lines)


def test_rescued_data_preserves_original_text(spark):
    text = '}{ "quoted", \\ \t \x01 😀 {'
    line = '1,"{0}","{0}"'.format(text.replace('"', '""'))
    rescued_df = parse(spark, "id,one,two", line).filter("_rescued_data IS NOT NULL")
    assert json.loads(rescued_df.first()["_rescued_data"]) == {"one": text, "two": text}


@pytest.mark.parametrize("sql_type", ["string", "int"])
def test_promote_rescued_matches_parsing_with_extended_schema(spark, sql_type):
    lines = ["1,7,x", "bad,7,", "2,web,x", "3,,x", "4,,", '5," a,b ",']
    promoted_df = promote_rescued(
        parse(spark, "id,Shop.No,other", *lines), "shop.no", sql_type
    )
    expected_df = parse(
        spark, "id,Shop.No,other", *lines, layout=f"{SCHEMA}, `shop.no` {sql_type}"
    )
    assert promoted_df.dtypes == expected_df.dtypes
    assert_rows(promoted_df, collect_tuples(expected_df))


def test_infers_narrowest_type_that_fits_all_values(spark):
    header = "small,large,real,day,mixed,padded,blank,small"
    lines = ["1,1,1,2026-01-01,1, 1,,x", "-2,2147483648,2.5e1,,2026-01-01,2,,y,surplus"]
    inferred = infer_schema(data_lines(spark, header, *lines), header.split(","))
    assert inferred == StructType.fromDDL(
        "small int, large bigint, real double, day date, mixed string, padded string, blank string"
    )
