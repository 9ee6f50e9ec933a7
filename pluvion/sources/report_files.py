"""Ingestion of daily report CSV files: line numbering, parsing and idempotent loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvion.columns import MEASURES, REPORT_TYPES
from pluvion.functions.sql import (
    with_columns,
    is_decimal,
    select_exprs,
    quoted,
    schema_ddl,
)
from pluvion.operators.ordering import limit_per_group, add_row_numbers
from pluvion.session import run_in_parallel, materialize
from pluvion.sources.stored import append_new_rows

LINE_KEY = ("file_name", "line_no")
REJECTION_STATUSES = ("bad_shape", "bad_key", "bad_number")
NULL_MARKER = "NA"

# A field is either fully quoted or has no quotes. Possessive quantifiers prevent backtracking on long malformed input.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(REPORT_TYPES) - 1}}}\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read report files that are trusted to be well formed; a malformed line fails the job."""
    options = {
        "header": True,
        "nullValue": NULL_MARKER,
        "escape": '"',
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema_ddl(REPORT_TYPES)).options(**options).csv(path)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines and number them from 1 within each file, even if the file spans multiple input splits."""
    lines = select_exprs(
        spark.read.option("lineSep", "\n").text(path),
        file_name="_metadata.file_path",
        split_start="_metadata.file_block_start",
        read_order="monotonically_increasing_id()",
        line_text="value",
    )
    numbered_df = add_row_numbers(lines, ["file_name"], ["split_start", "read_order"])
    return select_exprs(
        numbered_df, "file_name", line_no="place", line_text="line_text"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Assign each line a validation ``status`` and parse the 'ok' lines into typed report columns.

    Headers and blank lines are 'skipped'. Other lines are rejected for malformed CSV structure, an invalid station
    or date, or an invalid number, in that order. Well-formed but implausible values are accepted.
    """
    field_index = {name: index for index, name in enumerate(REPORT_TYPES)}
    trimmed_df = with_columns(
        lines,
        line="IF(endswith(line_text, '\\r'), left(line_text, length(line_text) - 1), line_text)",
    )
    quoted_fields_expr = (
        f"regexp_extract_all(concat(line, ','), {quoted(f'({_FIELD_PATTERN}),')}, 1)"
    )
    split_df = with_columns(
        trimmed_df,
        fields=f"""CASE WHEN NOT contains(line, '"') THEN split(line, ',')
                        WHEN line RLIKE {quoted(_LINE_PATTERN)} THEN {quoted_fields_expr} END""",
    )
    unquote_expr = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    normalized_df = with_columns(
        split_df,
        fields=f"""transform(transform(IF(array_size(fields) = {len(REPORT_TYPES)}, fields, NULL), field -> {unquote_expr}),
                             text -> IF(text IN ('', '{NULL_MARKER}'), NULL, text))""",
    )
    date_expr = f"fields[{field_index['obs_date']}]"
    station_expr = f"fields[{field_index['station']}]"
    numeric_fields_expr = (
        f"array({', '.join(f'fields[{field_index[measure]}]' for measure in MEASURES)})"
    )
    validated_df = with_columns(
        normalized_df,
        status=f"""CASE WHEN line_no = 1 OR coalesce(line, '') = '' THEN 'skipped'
                        WHEN fields IS NULL THEN 'bad_shape'
                        WHEN {station_expr} IS NULL OR try_cast({date_expr} AS DATE) IS NULL
                             OR {date_expr} NOT RLIKE {quoted(_DATE_PATTERN)} THEN 'bad_key'
                        WHEN exists({numeric_fields_expr}, text -> NOT {is_decimal("text")}) THEN 'bad_number'
                        ELSE 'ok' END""",
    )
    cast_exprs = {
        name: f"IF(status = 'ok', try_cast(fields[{field_index[name]}] AS {type_name}), NULL)"
        for name, type_name in REPORT_TYPES.items()
    }
    return select_exprs(validated_df, *LINE_KEY, "status", "line_text", **cast_exprs)


def get_valid_reports(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed reports that passed validation, without their raw text."""
    return parsed_df.filter("status = 'ok'").drop("line_text")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines for manual review, with their raw text and the rejection reason in ``status``."""
    return parsed_df.filter(f"status IN {REJECTION_STATUSES}").select(
        *LINE_KEY, "status", "line_text"
    )


def to_report_table(parsed_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Convert valid lines to ``weather_obs`` rows, with IDs in file order and the current time as ``received_at``."""
    numbered_df = add_row_numbers(
        parsed_df.filter("status = 'ok'").select(*LINE_KEY, *REPORT_TYPES), [], LINE_KEY
    )
    return select_exprs(
        numbered_df,
        f"place + {first_id - 1} AS obs_id",
        *REPORT_TYPES,
        received_at="localtimestamp()",
    )


def load_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Append lines not yet loaded to ``reports`` or ``rejected_lines`` and return the union of both tables."""
    parsed_df = materialize(parse_lines(limit_per_group(lines, LINE_KEY, ["line_no"])))
    valid_df, rejected_df = run_in_parallel(
        lines.sparkSession,
        [
            lambda: append_new_rows(
                get_valid_reports(parsed_df), f"{out_dir}/reports", LINE_KEY
            ),
            lambda: append_new_rows(
                rejected_lines(parsed_df), f"{out_dir}/rejected_lines", LINE_KEY
            ),
        ],
    )
    return valid_df.unionByName(rejected_df.drop("line_text"), allowMissingColumns=True)
