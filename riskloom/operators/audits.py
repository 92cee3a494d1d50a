"""Data quality audits for missing and duplicate messages, late-arriving payments and feature drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.labels import is_fraud
from riskloom.operators.frames import fill_missing_keys, create_small_dataframe
from riskloom.operators.ordering import with_preceding_maxima
from riskloom.operators.selection import compute_order_statistics
from riskloom.schema import PAYMENT_FIELDS

WATERMARK_CANDIDATES_MINUTES = (1, 10, 60, 120, 360, 1440)

_PARTITION_KEY = ("topic", "msg_partition")
_WORD_BITS = 6
_BLOCK_BITS = 22


def audit_offsets(records: DataFrame) -> DataFrame:
    """Count deliveries, distinct messages and offset gaps per topic and partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. Bitmaps are then merged into blocks, and blocks into
    partitions, so that no task sorts the offsets of a whole partition.
    """
    bitmaps = (
        records.groupBy(*_PARTITION_KEY, F.shiftright("msg_offset", _WORD_BITS))
        .agg(
            F.count("*").alias("deliveries"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.expr(
                f"bit_or(shiftleft(1L, int(msg_offset & {2**_WORD_BITS - 1}))) AS seen"
            ),
        )
        .selectExpr("*", "regexp_extract_all(bin(seen), '0++(?=1)', 0) AS holes")
        .selectExpr(
            "*",
            "bit_count(seen) AS messages",
            "size(holes) AS gaps",
            "coalesce(length(array_max(holes)), 0) AS longest_gap",
        )
    )
    blocks = _merge_offset_ranges(
        bitmaps.withColumn("block", F.shiftright("first_offset", _BLOCK_BITS)), "block"
    )
    return _merge_offset_ranges(blocks).selectExpr(
        *_PARTITION_KEY,
        "deliveries",
        "messages",
        "deliveries - messages AS redeliveries",
        "first_offset",
        "last_offset",
        "gaps",
        "last_offset - first_offset - (messages - 1) AS missing_offsets",
        "longest_gap",
    )


def _merge_offset_ranges(offset_ranges: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate disjoint offset ranges, also counting the gaps between consecutive ranges."""
    offset_window = Window.partitionBy(*_PARTITION_KEY, *extra_keys).orderBy(
        "first_offset"
    )
    return (
        offset_ranges.withColumn(
            "gap", F.col("first_offset") - F.lag("last_offset").over(offset_window) - 1
        )
        .groupBy(*_PARTITION_KEY, *extra_keys)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.expr("sum(gaps) + count_if(gap > 0) AS gaps"),
            F.expr("max(greatest(longest_gap, gap)) AS longest_gap"),
        )
    )


def audit_lateness(
    payments: DataFrame, delays_minutes: Sequence[int] = WATERMARK_CANDIDATES_MINUTES
) -> DataFrame:
    """Per watermark delay, the payments that trail the newest event that arrived before them by more.

    Among payments that arrive together the oldest event is put first, so none of them makes another late, and
    a bulk load with a single arrival time can still be divided among tasks.
    """
    arrivals = (
        payments.filter("event_time IS NOT NULL")
        .groupBy(
            F.unix_micros("arrived_at").alias("arrived"),
            F.unix_micros("event_time").alias("happened"),
        )
        .agg(F.count("*").alias("payments"), F.count_if(is_fraud()).alias("frauds"))
    )

    def late_count_sql(column: str, minutes: int) -> str:
        return f"coalesce(sum({column}) FILTER (WHERE happened_before - happened > {minutes * 60_000_000}), 0)"

    delay_structs = ", ".join(
        f"struct({minutes} AS delay_minutes, {late_count_sql('payments', minutes)} AS late_rows, "
        f"{late_count_sql('frauds', minutes)} AS late_frauds)"
        for minutes in delays_minutes
    )
    return (
        with_preceding_maxima(arrivals, [], ["arrived", "happened"], ["happened"])
        .selectExpr(f"array({delay_structs}) AS delays", "sum(payments) AS total")
        .selectExpr("inline(delays)", "total")
        .selectExpr("* EXCEPT (total)", "late_rows / total AS late_share")
    )


def measure_drift(
    history: DataFrame, live: DataFrame, features: Sequence[str], n_bands: int = 10
) -> DataFrame:
    """Compute historical and live row counts and the drift contribution per feature and historical quantile band.

    The ``drift`` of a feature's bands sums to its population stability index (PSI). Features must be finite.
    """

    def get_cut_ranks(size: int) -> list[int]:
        return [-(-cut * size // n_bands) for cut in range(1, n_bands)]

    sizes, quantiles = compute_order_statistics(
        history.select(F.posexplode(F.array(*features))),
        F.col("pos"),
        F.col("col"),
        lambda sizes: [
            (position, rank)
            for position, size in sizes.items()
            for rank in get_cut_ranks(size)
        ],
    )

    def band_sql(position: int) -> str:
        cut_points = (
            [quantiles[position, rank] for rank in get_cut_ranks(sizes[position])]
            if sizes
            else []
        )
        return " + ".join(
            ["0", *(f"int({features[position]} > {cut!r}D)" for cut in cut_points)]
        )

    bands_expr = f"posexplode(array({', '.join(map(band_sql, range(len(features))))})) AS (position, band)"
    counts = (
        history.selectExpr("false AS is_live", bands_expr)
        .unionByName(live.selectExpr("true AS is_live", bands_expr))
        .groupBy("position", "band")
        .agg(
            F.expr("count_if(NOT is_live) AS history_rows"),
            F.expr("count_if(is_live) AS message_rows"),
        )
    )
    grid = create_small_dataframe(
        history.sparkSession,
        ((position, band) for position in sizes for band in range(n_bands)),
        "position int, band int",
    )
    # Add-one smoothing keeps the logarithm finite for empty bands.
    history_share, live_share = (
        (F.col(count_col) + 1)
        / (F.sum(count_col).over(Window.partitionBy("position")) + n_bands)
        for count_col in ("history_rows", "message_rows")
    )
    return fill_missing_keys(grid, counts).select(
        F.get(F.lit(list(features)), "position").alias("feature"),
        "band",
        "history_rows",
        "message_rows",
        ((live_share - history_share) * F.log(live_share / history_share)).alias(
            "drift"
        ),
    )


def find_duplicate_payments(history: DataFrame) -> DataFrame:
    """Find duplicate payments, matching on all eleven fields and ``event_time``.

    Returns one row per set of duplicates, with the number of ``copies``, lowest id, and first and last arrival.
    Rows missing the event time, the amount or either account are excluded, as they cannot be matched reliably.
    """
    return (
        history.dropna(subset=["event_time", "amount", "nameOrig", "nameDest"])
        .groupBy(*PAYMENT_FIELDS, "event_time")
        .agg(
            F.count("*").alias("copies"),
            F.min("txn_id").alias("lowest_txn_id"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .filter("copies > 1")
    )
