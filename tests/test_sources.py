"""Tests for reading raw files and input tables, and for safely updating partitioned tables."""

from __future__ import annotations

from datetime import date

import pytest

from pluvion.columns import REPORT_TYPES
from pluvion.functions.sql import quoted
from pluvion.operators.bounded import create_small_df
from pluvion.plans.features import temperature_features
from pluvion.sources import files, report_files
from pluvion.sources.stored import StoredTable, date_partition_expr
from pluvion.sources.tables import TABLE_TYPES, require_columns
from tests.support import assert_tables_equal, get_physical_plan

_WEATHER_CSV_FIELDS = "1.5,-2,NA,,0,N,3,,NA,4,5,6,7,1000.1,999,8,9,10,11,No,Yes"
_VALID_LINE = f"2017-05-01,Somewhere,{_WEATHER_CSV_FIELDS}"

# Synthetic lines, including deliberately malformed ones.
_EXPECTED_STATUS_BY_LINE = {
    _VALID_LINE: "ok",
    f"{_VALID_LINE}\r": "ok",
    f'"2016-02-29","Up, ""Over""",{_WEATHER_CSV_FIELDS}': "ok",
    f"2017-05-01, ,{_WEATHER_CSV_FIELDS}": "ok",
    "": "skipped",
    "\r": "skipped",
    None: "skipped",
    f"{_VALID_LINE},": "bad_shape",
    _VALID_LINE.rpartition(",")[0]: "bad_shape",
    f'2017-05-01,"open,{_WEATHER_CSV_FIELDS}': "bad_shape",
    f'2017-05-01,in"side",{_WEATHER_CSV_FIELDS}': "bad_shape",
    f'2017-05-01,"closed"early,{_WEATHER_CSV_FIELDS}': "bad_shape",
    '"' + 'junk""' * 20_000: "bad_shape",
    f'2017-05-01,"NA",{_WEATHER_CSV_FIELDS}': "bad_key",
    f"2017-02-29,Somewhere,{_WEATHER_CSV_FIELDS}": "bad_key",
    f"2017-5-1,Somewhere,{_WEATHER_CSV_FIELDS}": "bad_key",
    f"2017-05-01\n,Somewhere,{_WEATHER_CSV_FIELDS}": "bad_key",
    ",".join(REPORT_TYPES): "bad_key",
    **{
        _VALID_LINE.replace("1.5", number): "bad_number"
        for number in ("1e3", "+1", ".5", "1.", " 1", "NaN", "1\n")
    },
}

_TABLE_SCHEMA = "key int, day date, value string"


def test_parse_lines_assigns_first_matching_status(spark):
    records = [
        ("f", 1, _VALID_LINE),
        *(
            ("f", line_no, line)
            for line_no, line in enumerate(_EXPECTED_STATUS_BY_LINE, 2)
        ),
    ]
    lines_df = create_small_df(
        spark, records, "file_name string, line_no bigint, line_text string"
    )
    header, *parsed = report_files.parse_lines(lines_df).orderBy("line_no").collect()
    assert [row.status for row in (header, *parsed)] == [
        "skipped",
        *_EXPECTED_STATUS_BY_LINE.values(),
    ]
    assert [
        parsed[1][name]
        for name in ("min_temp", "max_temp", "rainfall", "rain_tomorrow")
    ] == [1.5, -2, None, "Yes"]
    assert (parsed[2].obs_date, parsed[2].station) == (date(2016, 2, 29), 'Up, "Over"')
    assert all(
        row[name] is None
        for row in parsed
        if row.status != "ok"
        for name in REPORT_TYPES
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [
        ",".join(REPORT_TYPES),
        *(_VALID_LINE.replace("Somewhere", f'"No. {i}, Upper"') for i in range(300)),
    ]
    (tmp_path / "day.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines_df = report_files.read_raw_lines(session, str(tmp_path))
    assert [
        (row.line_no, row.line_text) for row in lines_df.orderBy("line_no").collect()
    ] == list(enumerate(lines, 1))
    reports_df = report_files.to_report_table(
        report_files.parse_lines(lines_df), first_id=0
    )
    assert dict(reports_df.dtypes) == TABLE_TYPES["weather_obs"]
    assert all(
        row.station == f"No. {row.obs_id}, Upper" for row in reports_df.collect()
    )
    assert_tables_equal(
        reports_df.select(*REPORT_TYPES),
        report_files.read_report_csv(spark, str(tmp_path)),
    )


def test_projection_prunes_columns_and_avoids_shuffle(spark, small_dir):
    plan = get_physical_plan(temperature_features(spark, small_dir))
    assert "humidity" not in plan and "Exchange" not in plan


def test_schema_validation_reports_missing_and_mistyped_columns(spark):
    with pytest.raises(ValueError, match="id is bigint, not string; other is missing"):
        require_columns(spark.range(1), {"id": "string", "other": None}, "the table")


@pytest.mark.parametrize("text", ["it's", "back\\slash\\", "${env:HOME}", "100%_\n"])
def test_sql_literal_round_trips_special_characters(spark, text):
    assert spark.range(1).selectExpr(quoted(text)).first()[0] == text


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = _table(spark, tmp_path)
    original_files = set((tmp_path / "rows/part=201701").iterdir())
    table.upsert(
        create_small_df(
            spark,
            [(2, date(2017, 2, 1), "new"), (3, date(2017, 3, 1), "new")],
            _TABLE_SCHEMA,
        ),
        ["key"],
    )
    assert _read_values_by_key(table) == {1: "old", 2: "new", 3: "new"}
    assert set((tmp_path / "rows/part=201701").iterdir()) == original_files


def test_replace_where_can_empty_a_partition(spark, tmp_path):
    table = _table(spark, tmp_path)
    table.replace_where(
        "day >= '2017-02-01'", create_small_df(spark, [], _TABLE_SCHEMA)
    )
    assert _read_values_by_key(table) == {1: "old"}


def test_interrupted_upsert_is_recovered_on_open(spark, tmp_path, monkeypatch):
    table = _table(spark, tmp_path)

    def truncate_partition_and_fail(df, _mode):
        df.limit(0).drop("part").write.mode("overwrite").parquet(
            f"{tmp_path}/rows/part=201702"
        )
        raise InterruptedError

    monkeypatch.setattr(table, "_write", truncate_partition_and_fail)
    with pytest.raises(InterruptedError):
        table.upsert(
            create_small_df(spark, [(4, date(2017, 2, 9), "new")], _TABLE_SCHEMA),
            ["key"],
        )
    reopened = StoredTable(
        spark, str(tmp_path), _TABLE_SCHEMA, date_partition_expr("day", 0)
    )
    assert _read_values_by_key(reopened) == {1: "old", 2: "old", 4: "new"}
    assert reopened.read([201702]).count() == 2


def _table(spark, table_dir) -> StoredTable:
    table = StoredTable(
        spark,
        str(table_dir),
        _TABLE_SCHEMA,
        date_partition_expr("day", expected_bytes=1 << 40),
    )
    table.create(
        create_small_df(
            spark,
            [(1, date(2017, 1, 1), "old"), (2, date(2017, 2, 1), "old")],
            _TABLE_SCHEMA,
        )
    )
    return table


def _read_values_by_key(table: StoredTable) -> dict:
    rows = table.read().collect()
    assert len({row.key for row in rows}) == len(rows)
    return {row.key: row.value for row in rows}
