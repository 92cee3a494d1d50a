"""Detect licence notices anywhere in a document, using only Spark SQL.

Each document is split into sliding windows of shingles with 50% overlap. MinHash LSH retrieves candidate templates
that have a similar window, and a candidate matches if the document contains enough of its shingles.

A verbatim notice always collides, because some document window equals a template window. To handle word
substitutions, each template uses the largest width at which at least one window keeps a Jaccard similarity of 0.6,
wherever the edits fall. With 16 bands of 2 hashes, the false negative probability is (1 - 0.6^2)^16, under 0.1%.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.keys import left_join_lookup, broadcast_if_small, repeat_rows, row_key
from riskloom.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from riskloom.llm.words import extract_matches, window_starts
from riskloom.operators.frames import (
    with_columns_evaluated_once,
    create_small_dataframe,
)
from riskloom.workspace import materialize

WORD_PATTERN = r"[\p{L}\p{N}]+"
SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 0.001
WINDOW_SIMILARITY = 0.6
_WINDOW_WIDTHS = (8, 4, 1)
_HASHES_PER_BAND = 2


def window_width(n_shingles: int, min_containment: float) -> int:
    """Return the largest width at which some window of a matching template must reach ``WINDOW_SIMILARITY``."""
    max_missing = sum(
        present / n_shingles >= min_containment for present in range(n_shingles)
    )
    for width in _WINDOW_WIDTHS[:-1]:
        disjoint_windows = (n_shingles - width // 2 + 1) // width
        if disjoint_windows > 0:
            missing_in_best = max_missing // disjoint_windows
            if (width - missing_in_best) / (
                width + missing_in_best
            ) >= WINDOW_SIMILARITY:
                return width
    return _WINDOW_WIDTHS[-1]


def band_count(width: int, miss_probability: float) -> int:
    """Return the number of LSH bands needed. Single-shingle windows are equal or disjoint, so one band suffices."""
    return (
        1
        if width == 1
        else math.ceil(
            math.log(miss_probability, 1 - WINDOW_SIMILARITY**_HASHES_PER_BAND)
        )
    )


def _with_shingles(df: DataFrame, text: Column, hashed: bool) -> DataFrame:
    def build_shingle(start: Column) -> Column:
        words = [F.col("words")[start + offset] for offset in range(SHINGLE_WORDS)]
        return F.xxhash64(*words) if hashed else F.concat_ws(" ", *words)

    df = with_columns_evaluated_once(
        df, words=extract_matches(F.lower(text), WORD_PATTERN)
    ).drop("text")
    return with_columns_evaluated_once(
        df,
        shingles=F.transform(
            window_starts(F.col("words"), SHINGLE_WORDS), build_shingle
        ),
    ).drop("words")


def _with_lsh_buckets(df: DataFrame, stride: Column) -> DataFrame:
    """Explode to one row per window with its LSH ``bucket``. Requires hashed ``shingles``, ``width`` and ``band``."""
    seeds = {
        f"seed{i}": F.xxhash64("width", "band", F.lit(i))
        for i in range(_HASHES_PER_BAND)
    }
    starts = window_starts(F.col("shingles"), F.col("width"), stride)
    # Pad narrow windows by repeating the last shingle, which does not change their MinHash values.
    window = [
        F.expr(f"get(shingles, start + least({offset}, width - 1))")
        for offset in range(max(_WINDOW_WIDTHS))
    ]
    minhashes = [
        F.least(*(F.xxhash64(shingle.bitwiseXOR(F.col(seed))) for shingle in window))
        for seed in seeds
    ]
    return (
        with_columns_evaluated_once(df, **seeds)
        .withColumn("start", F.explode(starts))
        .withColumn("bucket", F.xxhash64(*minhashes))
    )


def _find_candidate_templates(
    texts: DataFrame,
    templates_df: DataFrame,
    min_containment: float,
    miss_probability: float,
) -> DataFrame:
    """Return the template ``candidates`` for each document ``key`` with at least one LSH collision."""
    hashed = _with_shingles(
        templates_df.select("template", "text"), F.col("text"), hashed=True
    ).filter(F.size("shingles") > 0)
    sizes = hashed.select("template", F.size("shingles")).collect()
    widths = [
        (template_id, window_width(size, min_containment))
        for template_id, size in sizes
    ]
    template_bands = [
        (template_id, width, band)
        for template_id, width in widths
        for band in range(band_count(width, miss_probability))
    ]
    banded = hashed.join(
        create_small_dataframe(
            texts.sparkSession, template_bands, "template int, width int, band int"
        ),
        "template",
    )
    index = materialize(
        _with_lsh_buckets(banded, F.lit(1)).select("bucket", "template").distinct(),
        "license-index",
    )

    bands = sorted({(width, band) for _, width, band in template_bands}) or [(1, 0)]
    probes = _with_shingles(texts, F.col("text"), hashed=True)
    probes = probes.selectExpr(
        "*", f"inline(array({', '.join(map(str, bands))})) AS (width, band)"
    )
    probes = _with_lsh_buckets(
        probes, F.expr("greatest(shiftright(width, 1), 1)")
    ).select("key", "bucket")
    collisions = probes.join(broadcast_if_small(index), "bucket")
    return materialize(
        collisions.groupBy("key").agg(F.collect_set("template").alias("candidates")),
        "license-hits",
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return each row's ``doc_id``, ``license``, ``category``, ``containment`` and sorted list of all ``licenses``.

    Containment is the fraction of a template's distinct three-word shingles found in the text, ignoring case and
    punctuation. If several licences match, ``license`` is the most restrictive, with ties broken by highest
    containment and then by name. If none matches, as for null or empty text, ``license``, ``category`` and
    ``containment`` are null and ``licenses`` is empty. Templates shorter than three words never match. Ids may be
    null or duplicated.
    """
    schema = "template int, license string, family string, category string, text string"
    templates_df = create_small_dataframe(
        docs.sparkSession,
        [(i, *template) for i, template in enumerate(templates)],
        schema,
    )
    texts = docs.select(row_key("doc_id", "text").alias("key"), "text")
    candidates = left_join_lookup(
        texts,
        _find_candidate_templates(
            texts, templates_df, min_containment, miss_probability
        ),
        "key",
    )
    candidates = _with_shingles(
        candidates, F.when(F.col("candidates").isNotNull(), F.col("text")), hashed=False
    )
    candidates = candidates.select(
        "key",
        "shingles",
        F.posexplode_outer("candidates").alias("position", "template"),
    )
    template_shingles = _with_shingles(templates_df, F.col("text"), hashed=False)
    template_shingles = template_shingles.withColumn(
        "wanted", F.array_distinct("shingles")
    ).drop("shingles")
    scored = with_columns_evaluated_once(
        candidates.join(broadcast_if_small(template_shingles), "template", "left"),
        containment=F.array_size(F.array_intersect("shingles", "wanted"))
        / F.array_size("wanted"),
    )

    strictness = F.array_position(F.lit(list(CATEGORIES)), F.col("category")).alias(
        "strictness"
    )
    match = F.struct(
        strictness,
        (-F.col("containment")).alias("distance"),
        "license",
        "category",
        "family",
    )
    doc_matches = scored.groupBy("key").agg(
        F.collect_set(F.when(F.col("containment") >= min_containment, match)).alias(
            "found"
        ),
        F.expr("count_if(zeroifnull(position) = 0) AS copies"),
    )

    def is_best_in_family(hit: Column) -> Column:
        return ~F.exists(
            "found",
            lambda other: (other.family == hit.family)
            & (other.distance < hit.distance),
        )

    best_per_family = F.filter("found", is_best_in_family)
    best_match = F.array_min(best_per_family)
    return repeat_rows(doc_matches, "copies").select(
        F.col("key.id").alias("doc_id"),
        best_match["license"].alias("license"),
        best_match["category"].alias("category"),
        (-best_match["distance"]).alias("containment"),
        F.sort_array(F.array_distinct(best_per_family["license"])).alias("licenses"),
    )
