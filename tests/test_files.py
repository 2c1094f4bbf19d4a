"""Test CSV reading and writing, raw sales line ingestion and table overwrite protection."""

import csv
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from panelcast.sources import schemas
from panelcast.sources.csv_files import read_csv, write_csv
from panelcast.sources.sales_lines import SalesLandingZone, parse_lines
from panelcast.sources.tables import (
    Tables,
    read_sales_with_row_ids,
    read_table,
    write_table,
)
from tests.made_up import HEADER, CSV_LINE_CASES, EDGE_CASE_ITEM_NAMES
from tests.support import collect_column, make_df


def read_csv_rows(directory) -> list[dict[str, str]]:
    rows = []
    for path in directory.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file, strict=True)
    return rows


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (index, "a.csv", index + 2, text)
        for index, (text, _) in enumerate(CSV_LINE_CASES)
    ]
    return make_df(spark, rows, schemas.FILE_LINES)


def test_parse_lines_returns_status_and_values(lines):
    parsed = {row.line_id: row for row in parse_lines(lines).collect()}
    assert {index: row.status for index, row in parsed.items()} == {
        index: status for index, (_, status) in enumerate(CSV_LINE_CASES) if status
    }
    assert parsed[3][-6:] == ('a, "b"', 3, 7, 10, 5.0, 5.0)
    assert parsed[5][-6:] == parsed[10][-6:] == (None,) * 6


def test_landing_zone_load_is_incremental_and_idempotent(spark, lines, tmp_path):
    landing_zone = SalesLandingZone(spark, str(tmp_path))
    landing_zone.load(lines.filter(col("line_id") % 2 == 0))
    landing_zone.load(lines)
    landing_zone.load(lines)
    assert collect_column(landing_zone.outcomes(), "status", "line_id") == [
        status for _, status in CSV_LINE_CASES if status
    ]
    bad_lines = [text for text, status in CSV_LINE_CASES if status not in ("ok", None)]
    assert (
        collect_column(landing_zone.quarantine(), "line_text", "line_no") == bad_lines
    )


def test_written_csv_round_trips_through_stdlib_reader(spark, awkward_data, tmp_path):
    write_csv(Tables(spark, awkward_data).catalog().repartition(3), str(tmp_path))
    assert Counter(row["item_name"] for row in read_csv_rows(tmp_path)) == Counter(
        name or "" for name in EDGE_CASE_ITEM_NAMES
    )


def test_csv_columns_are_resolved_by_name_and_cast_to_schema(spark, tmp_path):
    path = tmp_path / "targets.csv"
    path.write_bytes(
        b'item_id,note,ID,shop_id\r\n5000000000,x,1,NA\r\n7,"a,b",2,\r\n8.0,,3,"nan"\r\n'
    )
    df = read_table(spark, str(path), schemas.TARGETS)
    assert dict(df.dtypes) == schemas.TARGETS
    assert sorted(map(tuple, df.collect())) == [
        (1, None, 5000000000),
        (2, None, 7),
        (3, None, 8),
    ]


def test_type_mismatch_error_reports_column_and_value(spark, tmp_path):
    (tmp_path / "targets.csv").write_text("ID,shop_id,item_id\n1,2.5,3\n")
    with pytest.raises(
        SparkRuntimeException, match="shop_id in .* must be bigint, but holds 2.5"
    ):
        read_table(spark, str(tmp_path), schemas.TARGETS).collect()


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(f"{HEADER}\n02.01.2013,0,59,22154,999.5,1\n")
    dtypes = [dtype for _, dtype in read_csv(spark, str(tmp_path)).dtypes]
    assert dtypes == ["string", "int", "int", "int", "double", "int"]


def test_duplicate_csv_records_get_unique_row_ids(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        f"{HEADER}\n" + "02.01.2013,0,59,22154,999.5,1\n" * 3
    )
    assert (
        len(
            set(collect_column(read_sales_with_row_ids(spark, str(tmp_path)), "row_id"))
        )
        == 3
    )


def test_missing_column_error_reports_column_name(spark, awkward_data, tmp_path):
    (tmp_path / "targets.csv").write_text("ID,item_id\n1,2\n")
    for location in (
        str(tmp_path),
        Tables(spark, awkward_data).location("item_catalog"),
    ):
        with pytest.raises(schemas.MissingColumnError, match="shop_id"):
            read_table(spark, location, schemas.TARGETS)


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ID,shop_id,item_id\n1,2,3\n")
    (tmp_path / "b.csv").write_text("ID,item_id,shop_id\n4,5,6\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_table(spark, str(tmp_path), schemas.TARGETS).collect()


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "partners.csv"
    unrelated_file.write_text("keep me")
    for location in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(location))
    assert unrelated_file.read_text() == "keep me"
