"""Parse CSV exports stored as one row per line (``file_id``, ``line_no``, ``line_text``) into typed columns.

Every file has its own header, so columns are resolved by name for each file. Header metadata is joined
to the lines without repartitioning them by file, however large a file is.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.cells import (
    CELL_TYPES,
    double_cell,
    int_cell,
    infer_cell_type,
    split_csv_line,
)
from riskloom.functions.numbers import finite_sql
from riskloom.operators.frames import with_columns_evaluated_once
from riskloom.operators.joins import lookup_join
from riskloom.schema import (
    LINE_KEY,
    MONEY_FIELDS,
    NUMBER_FIELDS,
    PAYMENT_FIELDS,
    TEXT_FIELDS,
)


def join_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Left join ``lines`` to ``files`` on ``file_id``."""
    return lookup_join(lines, files, ["file_id"], LINE_KEY)


def filter_lines_by_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the lines whose ``file_id`` is in ``files``, which must be unique on ``file_id``."""
    return (
        join_files(lines, files.selectExpr("file_id", "true AS _listed"))
        .filter("_listed")
        .drop("_listed")
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no = 1").select(
        "file_id",
        F.col("line_text").alias("header"),
        split_csv_line("line_text").alias("names"),
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no != 1 AND line_text != ''")


def _get_field_positions(lines: DataFrame) -> DataFrame:
    """Return each field's last position in each file's header. All positions are null if any field is missing."""
    has_all_fields = " AND ".join(
        f"array_contains(names, '{name}')" for name in PAYMENT_FIELDS
    )
    positions = (
        f"int(size(backwards) - array_position(backwards, '{name}')) AS {name}_at"
        for name in PAYMENT_FIELDS
    )
    return (
        _extract_headers(lines)
        .selectExpr(
            "file_id", f"if({has_all_fields}, reverse(names), NULL) AS backwards"
        )
        .selectExpr("file_id", *positions)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into its key, the eleven typed fields, and any validation error.

    ``reason`` is null for a valid line, otherwise 'bad_header', 'empty' or 'bad_number'. ``bad_field`` names the
    first invalid numeric field. Only rejected lines keep their ``line_text``. A missing cell is treated as empty.
    """
    lines_with_positions = join_files(
        _filter_data_lines(lines), _get_field_positions(lines)
    )
    cells = lines_with_positions.withColumn(
        "cells", split_csv_line("line_text")
    ).selectExpr(
        *LINE_KEY,
        "line_text",
        "step_at IS NOT NULL AS has_header",
        *(f"coalesce(get(cells, {name}_at), '') AS {name}" for name in TEXT_FIELDS),
        *(
            f"coalesce(get(cells, {name}_at), '') AS {name}_cell"
            for name in NUMBER_FIELDS
        ),
    )
    typed = with_columns_evaluated_once(
        cells,
        **{
            name: (double_cell if name in MONEY_FIELDS else int_cell)(f"{name}_cell")
            for name in NUMBER_FIELDS
        },
    )
    first_failure = " ".join(
        f"WHEN ({finite_sql(name)}) IS NOT TRUE THEN ('{name}' AS field, {name}_cell = '' AS empty)"
        for name in NUMBER_FIELDS
    )
    return with_columns_evaluated_once(
        typed, fault=F.expr(f"CASE {first_failure} END")
    ).selectExpr(
        *LINE_KEY,
        *PAYMENT_FIELDS,
        """CASE WHEN fault IS NULL THEN NULL WHEN NOT has_header THEN 'bad_header'
                WHEN fault.empty THEN 'empty' ELSE 'bad_number' END AS reason""",
        "if(has_header, fault.field, NULL) AS bad_field",
        "if(fault IS NULL, NULL, line_text) AS line_text",
    )


def select_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed payments with their file id and line number."""
    return parsed.filter("reason IS NULL").select(*LINE_KEY, *PAYMENT_FIELDS)


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their raw text and rejection reason."""
    return parsed.filter("reason IS NOT NULL").select(
        *LINE_KEY, "reason", "bad_field", "line_text"
    )


def empty_text_as_null(payments: DataFrame) -> DataFrame:
    """Convert empty text fields to null for storage, since CSV cannot distinguish empty from missing values."""
    return payments.withColumns(
        {name: F.expr(f"nullif({name}, '')") for name in TEXT_FIELDS}
    )


def count_lines_by_file(parsed: DataFrame) -> DataFrame:
    """Return the total and rejected line counts and the first rejected line number for each file with data lines."""
    return parsed.groupBy("file_id").agg(
        F.count("*").alias("data_lines"),
        F.count("reason").alias("bad_lines"),
        F.expr("min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_line"),
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, and count the non-empty ones, for each column of each file.

    Repeated header lines, such as those left by concatenating exports, are ignored.
    """
    headers = _extract_headers(lines).filter("header != ''")
    column_stats = (
        join_files(
            _filter_data_lines(lines),
            headers.selectExpr("file_id", "header", "size(names) AS width"),
        )
        .filter("line_text != header")
        .select(
            "file_id", F.slice(split_csv_line("line_text"), 1, "width").alias("cells")
        )
        .selectExpr("file_id", "posexplode_outer(cells) AS (position, cell)")
        .groupBy("file_id", "position")
        .agg(
            F.max(infer_cell_type("cell")).alias("widest"),
            F.count("*").alias("lines"),
            F.expr("count_if(cell != '') AS filled"),
        )
    )
    columns = headers.selectExpr(
        "file_id", "posexplode(names) AS (position, column_name)"
    )
    return columns.join(column_stats, ["file_id", "position"], "left").select(
        "file_id",
        F.expr("position + 1 AS column_no"),
        "column_name",
        F.coalesce(F.get(F.lit(list(CELL_TYPES)), "widest"), F.lit("string")).alias(
            "inferred_type"
        ),
        # Short lines lack trailing cells, but every line has a first cell, so the maximum is the row count.
        F.zeroifnull(F.max("lines").over(Window.partitionBy("file_id"))).alias(
            "data_rows"
        ),
        F.zeroifnull("filled").alias("filled_rows"),
    )
