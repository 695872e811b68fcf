"""Test reading the airport master CSV file. The malformed records in these tests are synthetic."""

import gzip
from pathlib import Path

import pandas as pd
import pytest
from flightlens.sources.airports import MASTER_TYPES, read_airport_master
from tests.rows import table, collect_tuples


def write(path: Path, text: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def test_airport_master_casts_columns_by_name_and_assigns_row_ids_in_file_order(
    spark, tmp_path
):
    text = 'STATE,LATITUDE,IATA_CODE,AIRPORT\nNA,1.25,007," São ""J"",\nIntl"\n,NaN,007,\nXX,junk,AAA,x\n'
    master = read_airport_master(spark, write(tmp_path / "airports.csv", text))
    assert collect_tuples(
        master, "iata_code", "row_id", "airport", "state", "latitude", "longitude"
    ) == [
        ("007", 1, ' São "J",\nIntl', "NA", 1.25, None),
        ("007", 2, None, None, None, None),
        ("AAA", 3, "x", "XX", None, None),
    ]


def test_missing_or_invalid_master_returns_empty_df_with_expected_schema(
    spark, tmp_path
):
    invalid_files = [
        write(tmp_path / "stateless.csv", "IATA_CODE\nAAA\n"),
        write(tmp_path / "empty.csv", ""),
    ]
    for path in (None, str(tmp_path / "absent.csv"), *invalid_files):
        master = read_airport_master(spark, path)
        assert (
            master.isEmpty()
            and {field.name: field.dataType for field in master.schema} == MASTER_TYPES
        )
