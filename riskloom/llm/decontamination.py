"""Detect and remove benchmark contamination in training documents, using only Spark SQL.

The benchmark's word n-grams (windows) are hashed and broadcast. Each document n-gram is looked up map-side, and
hits are verified by comparing the words to rule out hash collisions. Only hits are shuffled.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.keys import left_join_lookup, row_key, anti_join
from riskloom.llm.words import ascii_lower, extract_matches, window_starts
from riskloom.operators.frames import with_columns_evaluated_once
from riskloom.operators.joins import MAX_BROADCAST_BYTES, estimate_row_bytes
from riskloom.workspace import materialize

WINDOW_WORDS = 10
# Non-alphanumeric ASCII separates words. Java regex tests ranges one by one, but a character list in a single lookup.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"


def _with_words(df: DataFrame) -> DataFrame:
    df = with_columns_evaluated_once(
        df, words=extract_matches(ascii_lower(F.col("text")), WORD_PATTERN)
    ).drop("text")
    return with_columns_evaluated_once(
        df, word_hashes=F.transform("words", lambda word: F.xxhash64(word))
    )


def _slice_window(array_col: str, length: Column) -> Column:
    return F.slice(array_col, F.col("start") + 1, length)


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode to one row per window of ``length`` words, adding its ``start`` and ``hash``."""
    df = df.withColumn(
        "start", F.explode(window_starts(F.col("words"), F.col("length")))
    )
    return df.withColumn(
        "hash", F.xxhash64(_slice_window("word_hashes", F.col("length")))
    )


def benchmark_windows(
    benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct word ``window`` with its ``hash`` and ``items``. An undersized item forms one window."""
    items = _with_words(
        benchmark.select(F.col("item_id").cast("string"), "text")
    ).filter(F.size("words") > 0)
    windows = _explode_windows(
        items.withColumn("length", F.least(F.size("words"), F.lit(window_size)))
    )
    grouped = windows.groupBy(
        "hash", _slice_window("words", F.col("length")).alias("window")
    )
    return grouped.agg(F.collect_set("item_id").alias("items"))


def _merge_hits(hits: DataFrame) -> DataFrame:
    array_cols = ("hit_words", "items")
    return hits.groupBy("key").agg(
        *(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
            for name in array_cols
        )
    )


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    """Return the ``key``, ``hit_words`` and ``items`` of each contaminated document.

    A benchmark larger than ``shard_bytes`` is broadcast in shards, with one scan of the documents per shard.
    """
    windows = materialize(
        benchmark_windows(benchmark, window_size), "benchmark-windows"
    )
    total_bytes, lengths = windows.agg(
        F.zeroifnull(F.sum(estimate_row_bytes(windows))),
        F.collect_set(F.size("window")),
    ).first()
    doc_windows = _with_words(
        docs.select(row_key("doc_id", "text").alias("key"), "text")
    )
    doc_windows = _explode_windows(
        doc_windows.withColumn("length", F.explode(F.lit(lengths or [window_size])))
    )

    num_shards = max(1, math.ceil(total_bytes / shard_bytes))
    shard_hits = []
    for shard in range(num_shards):
        hits = (
            doc_windows.join(
                F.broadcast(windows.filter(F.pmod("hash", F.lit(num_shards)) == shard)),
                "hash",
            )
            .filter(_slice_window("words", F.size("window")) == F.col("window"))
            .selectExpr(
                "key", "sequence(start, start + size(window) - 1) AS hit_words", "items"
            )
        )
        shard_hits.append(materialize(_merge_hits(hits), "benchmark-hits"))
    return (
        shard_hits[0]
        if num_shards == 1
        else materialize(
            _merge_hits(reduce(DataFrame.union, shard_hits)), "benchmark-hits"
        )
    )


def report_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    shard_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, zero-based ``hit_words`` positions and matching benchmark ``items``.

    A word is a hit if it falls within a matching benchmark window, ignoring ASCII case. ``items`` holds sorted,
    distinct ids as strings. Null text has no words, in both documents and items. Items with a null id still match
    but are not listed. Document ids may be null or duplicated.
    """
    n_words = F.size(extract_matches(F.col("text"), WORD_PATTERN)).cast("bigint")
    word_counts = docs.select(
        row_key("doc_id", "text").alias("key"), n_words.alias("n_words")
    )
    return left_join_lookup(
        word_counts, _find_hits(docs, benchmark, window_size, shard_bytes), "key"
    ).selectExpr(
        "key.id AS doc_id",
        "n_words",
        "coalesce(hit_words, array()) AS hit_words",
        "coalesce(items, array()) AS items",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    shard_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows in which ``report_contamination`` finds no hits."""
    return anti_join(
        docs,
        row_key("doc_id", "text"),
        _find_hits(docs, benchmark, window_size, shard_bytes),
    )


def remove_contaminated_words(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    shard_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove contaminated words and their trailing separators from ``text``, keeping all rows and other content."""
    df = docs.select(
        row_key("doc_id", "text").alias("key"), F.struct("*").alias("document")
    )
    df = left_join_lookup(
        df, _find_hits(docs, benchmark, window_size, shard_bytes).drop("items"), "key"
    )
    text = F.col("document.text")
    has_hits = F.col("hit_words").isNotNull()
    df = with_columns_evaluated_once(
        df,
        pieces=F.when(
            has_hits, extract_matches(text, f"{WORD_PATTERN}[{_SEPARATORS}]*")
        ),
    )
    clean_positions = F.array_except(window_starts(F.col("pieces"), 1), "hit_words")
    leading_separators = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    clean_text = F.concat_ws(
        "",
        leading_separators,
        F.transform(clean_positions, lambda pos: F.col("pieces")[pos]),
    )
    clean_doc = F.col("document").withField(
        "text", F.when(has_hits, clean_text).otherwise(text)
    )
    return df.select(clean_doc.alias("document")).select("document.*")
