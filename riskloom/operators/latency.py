"""Consumer latency and backlog metrics for a topic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.schema import MESSAGE_KEY

WAIT_PERCENTILES = (50, 95, 99)

# Wait times use logarithmic histogram buckets, each with an upper bound 1% higher than the previous one.
_BUCKET_GROWTH = 1.01


def latency_by_partition(messages_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Compute scored, rejected and pending counts, peak backlog and wait times in seconds per topic partition.

    ``messages_df`` has one row per message in the topic, with ``msg_time``. ``processed_df`` has the processed
    messages, with ``stored_at``. Either input may supply the ``rejected`` flag. Percentiles are accurate to
    within 1%, and the peak backlog has one-second resolution.
    """
    timings_df = messages_df.join(processed_df, list(MESSAGE_KEY), "left").select(
        "msg_partition",
        F.expr("rejected AND stored_at IS NOT NULL AS rejected"),
        F.unix_seconds("msg_time").alias("reached"),
        F.unix_seconds("stored_at").alias("left"),
        ((F.unix_micros("stored_at") - F.unix_micros("msg_time")) / 1e6).alias("wait"),
    )
    # Clock skew between broker and storage can produce negative wait times, so clamp them to zero.
    histogram_df = (
        timings_df.withColumn("wait", F.expr("if(wait < 0, 0, wait)"))
        .groupBy(
            "msg_partition",
            "reached",
            "left",
            F.expr(f"ceil(log({_BUCKET_GROWTH}, wait + 1e-6)) AS bucket"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.count_if("rejected").alias("rejected"),
            F.sum("wait").alias("waited"),
            F.max("wait").alias("longest"),
        )
    )
    return _compute_wait_stats(histogram_df).join(
        _compute_peak_backlog(histogram_df), "msg_partition"
    )


def _compute_wait_stats(histogram_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("msg_partition")
    sums = (F.sum(name).alias(name) for name in ("messages", "rejected", "waited"))
    processed_count = F.expr("if(bucket IS NULL, 0, messages)")
    return (
        histogram_df.groupBy("msg_partition", "bucket")
        .agg(*sums, F.max("longest").alias("longest"))
        .withColumn(
            "share",
            F.try_divide(
                F.sum(processed_count).over(window.orderBy("bucket")),
                F.sum(processed_count).over(window),
            ),
        )
        .groupBy("msg_partition")
        .agg(
            F.sum("messages").alias("messages"),
            (F.sum(processed_count) - F.sum("rejected")).alias("scored"),
            F.sum("rejected").alias("rejected"),
            F.try_divide(F.sum("waited"), F.sum(processed_count)).alias(
                "mean_wait_seconds"
            ),
            *(
                F.expr(
                    f"min(longest) FILTER (WHERE 100 * share >= {percentile}) AS p{percentile}_wait_seconds"
                )
                for percentile in WAIT_PERCENTILES
            ),
            F.max("longest").alias("max_wait_seconds"),
            (F.sum("messages") - F.sum(processed_count)).alias("backlog"),
        )
    )


def _compute_peak_backlog(histogram_df: DataFrame) -> DataFrame:
    """Compute the peak backlog per topic partition.

    A message is in the backlog from the second it reached the topic through the second it was stored.
    """
    deltas_sql = "inline(array((reached AS second, messages AS change), (`left` + 1 AS second, -messages AS change)))"
    return (
        histogram_df.selectExpr("msg_partition", deltas_sql)
        .filter("second IS NOT NULL")
        .groupBy("msg_partition", "second")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "waiting",
            F.sum("change").over(Window.partitionBy("msg_partition").orderBy("second")),
        )
        .groupBy("msg_partition")
        .agg(F.max("waiting").alias("peak_backlog"))
    )
