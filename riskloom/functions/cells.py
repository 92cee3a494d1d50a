"""Column expressions for splitting CSV lines, casting cells and inferring their types.

Spark's built-in casts are more permissive than the export format: they accept ``1.5d``, ``0x1p3``, ``inf`` and tabs.
Each cell is therefore validated against a regex for the format before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the cell after it. Possessive quantifiers avoid a stack overflow on long quoted cells.
_CELL_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Ordered from narrowest to widest: each type accepts every value of the preceding types.
CELL_TYPES = ("int", "bigint", "double", "string")


def split_csv_line(line: str) -> Column:
    """Split a CSV line into an array of unquoted cells. Lines without quotes skip the regex."""
    return F.expr(f"""
        CASE WHEN NOT contains(`{line}`, '"') THEN split(`{line}`, ',')
        ELSE transform(
            regexp_extract_all(concat(',', `{line}`), r'{_CELL_PATTERN}', 1),
            cell -> if(startswith(cell, '"') AND endswith(cell, '"') AND length(cell) > 1,
                       replace(substring(cell, 2, length(cell) - 2), repeat('"', 2), '"'),
                       cell))
        END
        """)


def int_cell(cell: str) -> Column:
    """Cast the cell to a 32-bit integer, or null if invalid. Surrounding spaces are allowed; ``7.0`` is invalid."""
    return F.expr(
        rf"CASE WHEN `{cell}` RLIKE r'\A *{_INTEGER_PATTERN} *\z' THEN try_cast(`{cell}` AS int) END"
    )


def double_cell(cell: str) -> Column:
    """Cast the cell to a double, or null if invalid. Out-of-range values overflow to infinity."""
    return F.expr(
        rf"CASE WHEN `{cell}` RLIKE r'\A *{_DECIMAL_PATTERN} *\z' THEN try_cast(`{cell}` AS double) END"
    )


def infer_cell_type(cell: str) -> Column:
    """Return the ``CELL_TYPES`` index of the narrowest type that fits the cell, or null for an empty cell."""
    return F.expr(rf"""
        CASE WHEN `{cell}` = '' THEN NULL
             WHEN `{cell}` RLIKE r'\A{_INTEGER_PATTERN}\z' THEN
                 CASE WHEN try_cast(`{cell}` AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN 0
                      WHEN try_cast(`{cell}` AS bigint) IS NOT NULL THEN 1
                      ELSE 2 END
             WHEN `{cell}` = 'NaN' OR `{cell}` RLIKE r'\A *{_DECIMAL_PATTERN} *\z' THEN 2
             ELSE 3
        END
        """)
