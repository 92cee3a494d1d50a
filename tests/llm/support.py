"""Builders for small test corpora. All texts, pages and addresses in these tests are synthetic."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tables import (
    BENCHMARK_SCHEMA,
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    PAGE_SCHEMA,
)
from riskloom.operators.frames import create_small_dataframe

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "pages": PAGE_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "labels": LABEL_SCHEMA,
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "key______",
    "words",
    "kept",
    "host",
    "content",
    "count",
    "n_tokens",
    "digest",
    "document",
    "_salt",
)

_SYLLABLES = "ka lo mi ne ru sa ti vo da fe gu hi".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate sentences of random pseudo-words. Texts from different seeds share almost no shingles."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    ]
    return " ".join(
        word + "." if position % 9 == 8 else word for position, word in enumerate(words)
    )


LONG_TEXT = generate_text(999, 30_000)
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r"),
    (904, "Ünï\x00cödé İΣ 漢字 😀 é\x1c\x85 it's <|endoftext|>"),
    (905, LONG_TEXT),
    (906, generate_text(906)),
    (906, generate_text(906)),
    (None, generate_text(907)),
    (-(2**63), generate_text(908)),
]


def _with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_document_rows(rows) -> list[tuple]:
    """Build full document rows from (id, text) or (id, text, lang, source). Language and source default to null."""
    return [
        (doc_id, text, *(metadata or (None, None)), text and len(text) or None)
        for doc_id, text, *metadata in rows
    ]


def documents(spark, rows) -> DataFrame:
    return _with_conflicting_columns(
        create_small_dataframe(
            spark, make_document_rows(rows), DOCUMENT_SCHEMA
        ).coalesce(3)
    )


def make_pages_df(spark, rows) -> DataFrame:
    return _with_conflicting_columns(
        create_small_dataframe(spark, rows, PAGE_SCHEMA).coalesce(3)
    )


def write_corpus(spark, output_dir: Path, **tables) -> str:
    for name, schema in SCHEMAS.items():
        df = _with_conflicting_columns(
            create_small_dataframe(spark, tables.get(name, []), schema)
        )
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def to_row_multiset(rows) -> Counter:
    """Return the rows as a multiset, converting list values to tuples."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
