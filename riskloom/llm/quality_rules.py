"""Reject documents whose quality signals are outliers for their language and source.

Each signal is summarized per language and source in a sketch of counts per logarithmic bucket (DDSketch; Masson,
Rim and Lee, 2019). Sketches merge by adding counts in any order, so they can be stored and combined across
batches. Thresholds are fences based on the interquartile range (IQR): unlike a percentile cutoff, they reject
nothing from a group without outliers. Implemented entirely in Spark SQL.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.keys import left_join_skewed, row_key, anti_join
from riskloom.llm.words import extract_matches, window_starts
from riskloom.operators.frames import with_columns_evaluated_once
from riskloom.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]+"
UPPERCASE_PATTERN = r"\p{Lu}+"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

RELATIVE_ERROR = 0.01
_BUCKET_RATIO = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
IQR_MULTIPLIER = 4.0
MIN_GROUP_DOCUMENTS = 50


class Signal(NamedTuple):
    """A quality signal defined as a SQL ratio. Its spread is the IQR, floored at ``least_spread``."""

    name: str
    value: str
    least_spread: float
    may_be_too_low: bool = False


SIGNALS = (
    Signal("word_length", "word_chars / n_words", 0.5, may_be_too_low=True),
    Signal("symbols", "n_symbols / n_words", 0.025),
    Signal("capitals", "n_capitals / word_chars", 0.07),
    Signal("duplicate_lines", "n_dup_lines / n_lines", 0.11),
    Signal("repeated_words", "n_repeat_words / n_words", 0.075),
)


def _words_in_repeated_windows(words: Column, word_hashes: Column) -> Column:
    """Count the words covered by repeated n-grams. A hash check lets most texts skip the sort and exact comparison."""
    starts = window_starts(words, REPEAT_WINDOW)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(word_hashes[start + n] for n in range(REPEAT_WINDOW))
        ),
    )

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(" ", *(words[start + n] for n in range(REPEAT_WINDOW)))
        return F.struct(text.alias("text"), start.alias("start"))

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(offsets: Column) -> Column:
        increments = F.transform(
            offsets,
            lambda start, i: F.least(
                start - F.get(offsets, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    # A single-element array binds the value to a lambda argument, so it is evaluated once however often it is used.
    exact_count = F.transform(
        F.transform(
            F.array(F.sort_array(F.transform(starts, build_ngram))), find_repeat_starts
        ),
        count_covered,
    )[0]
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(words) - (REPEAT_WINDOW - 1),
        exact_count,
    ).otherwise(0)


def _document_key() -> Column:
    return row_key("doc_id", "text", "lang", "source")


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``lang``, ``source``, the counts used by the signals, and ``base_failed``."""
    text = F.coalesce("text", F.lit(""))

    def count_matching_chars(pattern: str) -> Column:
        return F.length(F.concat_ws("", extract_matches(text, pattern)))

    df = docs.select(_document_key().alias("key"), "lang", "source", "text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    df = with_columns_evaluated_once(
        df, words=extract_matches(text, WORD_PATTERN), lines=lines
    )
    df = with_columns_evaluated_once(
        df, word_hashes=F.transform("words", lambda word: F.xxhash64(word))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matching_chars(SYMBOL_PATTERN),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _words_in_repeated_windows(
            F.col("words"), F.col("word_hashes")
        ),
        "n_capitals": count_matching_chars(UPPERCASE_PATTERN),
        "n_lines": F.size("lines"),
    }
    df = df.select(
        "key",
        "lang",
        "source",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return df.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)


def sketch_signals(
    metrics: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Count the ``documents`` that pass the base rule by ``lang``, ``source``, ``signal`` and ``bucket``.

    Zero values go in the null bucket. The union of two sketch tables is the sketch of the combined corpora.
    """
    stack_args = ", ".join(
        f"'{signal.name}', double({signal.value})" for signal in signals
    )
    return (
        metrics.filter("NOT base_failed")
        .selectExpr(
            "lang", "source", f"stack({len(signals)}, {stack_args}) AS (signal, value)"
        )
        .groupBy(
            "lang",
            "source",
            "signal",
            F.ceil(F.log("value") / math.log(_BUCKET_RATIO)).alias("bucket"),
        )
        .agg(F.count("*").alias("documents"))
    )


def _scope_keys() -> list[Column]:
    """Return null-safe grouping keys for the (language, source), language and corpus scopes."""
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    return [F.to_json(F.array(lang, source)), F.to_json(F.array(lang)), F.lit("[]")]


def compute_outlier_fences(
    sketches: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    spreads: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute ``fences`` (``low`` and ``high`` per signal) for the corpus and each ``scope`` with enough documents."""
    bucket_value = F.zeroifnull(
        2 * F.pow(_BUCKET_RATIO, "bucket") / (_BUCKET_RATIO + 1)
    )

    def build_fence(signal: Signal) -> Column:
        quartiles = F.percentile(
            F.when(F.col("signal") == signal.name, bucket_value),
            [0.25, 0.75],
            F.col("documents"),
        )
        margin = spreads * F.greatest(
            quartiles[1] - quartiles[0], F.lit(signal.least_spread)
        )
        low = quartiles[0] - margin if signal.may_be_too_low else F.lit(-math.inf)
        return F.struct(low.alias("low"), (quartiles[1] + margin).alias("high")).alias(
            signal.name
        )

    return (
        sketches.withColumn("scope", F.explode(F.array(*_scope_keys())))
        .groupBy("scope", "signal", "bucket")
        .agg(F.sum("documents").alias("documents"))
        .groupBy("scope")
        .agg(
            F.struct(*map(build_fence, signals)).alias("fences"),
            (F.sum("documents") / len(signals)).alias("size"),
        )
        .filter(
            (F.col("size") >= min_documents) | (F.col("scope") == _scope_keys()[-1])
        )
        .drop("size")
    )


def _compute_verdicts(
    docs: DataFrame, signals: Sequence[Signal], fences: DataFrame | None
) -> DataFrame:
    df = materialize(compute_document_metrics(docs), "quality-signals")
    fences = materialize(
        (
            compute_outlier_fences(sketch_signals(df, signals), signals)
            if fences is None
            else fences
        ),
        "fences",
    )
    group_key, language_key, corpus_key = _scope_keys()
    for name, scope in (("group_fences", group_key), ("language_fences", language_key)):
        df = left_join_skewed(
            df.withColumn("scope", scope), fences.toDF("scope", name), "scope", "key"
        )
    df = df.withColumn(
        "corpus_fences",
        fences.filter(F.col("scope") == corpus_key).select("fences").scalar(),
    )
    df = with_columns_evaluated_once(
        df, fences=F.coalesce("group_fences", "language_fences", "corpus_fences")
    )

    def outlier_reason(signal: Signal) -> Column:
        fence = F.col("fences")[signal.name]
        return F.when(
            ~F.expr(signal.value).between(fence["low"], fence["high"]), signal.name
        )

    reason = F.when(F.col("base_failed"), "base").otherwise(
        F.coalesce(*map(outlier_reason, signals))
    )
    return df.select(
        "key",
        *COUNT_COLUMNS,
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )


def evaluate_quality_rules(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    fences: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and first rejection ``reason``.

    The base rule rejects texts with fewer than 20 words (including null and empty texts) or with over 30% of their
    words in repeated n-grams. The rest must lie within the inclusive fences for their language and source. Small
    groups fall back to the language fences, then the corpus fences. Fences are fitted on all of ``docs`` unless
    provided. A null language or source forms its own group. Duplicate rows are counted separately.
    """
    return (
        _compute_verdicts(docs, signals, fences)
        .select(F.col("key.id").alias("doc_id"), "*")
        .drop("key")
    )


def filter_by_rules(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    fences: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality_rules`` marks as ``kept``."""
    return anti_join(
        docs,
        _document_key(),
        _compute_verdicts(docs, signals, fences).filter("NOT kept"),
    )
