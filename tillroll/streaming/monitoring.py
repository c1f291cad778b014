"""Streaming monitoring for collection runs: hourly failure counts, stalls and retry outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lead,
    lit,
    make_dt_interval,
    struct,
    when,
)

from tillroll.operators.reports import has_failed, has_no_records
from tillroll.operators.rows import get_max_row_per_key
from tillroll.sources.store import Table, TableStore
from tillroll.sources.workspace import cached, resolve_output_folder
from tillroll.streaming.runner import (
    FILES_PER_BATCH,
    LOCATION_SHARD_EXPR,
    run_stream,
    read_stream,
)

SESSION_GAP_SECONDS = 60
RETRY_WINDOW_SECONDS = 120

HOURLY_COUNTS = Table(
    "hours", "hour_start timestamp_ntz, n_pages bigint, n_failed bigint, n_empty bigint"
)
SESSIONS = Table(
    "sessions",
    "form_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, n_pages bigint",
    shard_by="form_id div 16",
)
ATTEMPTS = Table(
    "attempts",
    "page_id bigint, location_seq bigint, fetched_at timestamp_ntz, failed boolean",
    LOCATION_SHARD_EXPR,
)
RETRY_OUTCOMES = Table(
    "outcomes",
    "page_id bigint, location_seq bigint, retry_page_id bigint, outcome string, batch_no int",
    LOCATION_SHARD_EXPR,
    resolve=lambda df: get_max_row_per_key(
        df, ["page_id", "location_seq"], ["batch_no", "retry_page_id", "outcome"]
    ),
)


def stream_collection_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Count responses, failures and empty reports in one-hour tumbling windows.

    Maintains the ``hours`` table in ``collection_health``.
    """
    hourly_counts = (
        read_stream(spark, input_dir, "report_pages", files_per_batch)
        .groupBy(F.window("fetched_at", "1 hour"))
        .agg(
            count("*").alias("n_pages"),
            count_if(has_failed(col("html"))).alias("n_failed"),
            count_if(has_no_records(col("html"))).alias("n_empty"),
        )
        .select(
            col("window.start").alias("hour_start"), "n_pages", "n_failed", "n_empty"
        )
    )
    store_dir = f"{resolve_output_folder(spark, output_dir)}/collection_health"
    # Partial aggregation runs in the scan tasks. With only one state row per hour, a few state
    # store partitions are enough.
    settings = {"spark.sql.shuffle.partitions": "2"}
    return run_stream(
        hourly_counts, store_dir, _upsert_hourly_counts, poll_every, settings
    ).read(HOURLY_COUNTS)


def _upsert_hourly_counts(store: TableStore, changed: DataFrame) -> None:
    with cached(changed):
        store.rewrite(
            HOURLY_COUNTS,
            touched_by=changed,
            change=lambda existing: existing.join(
                changed, "hour_start", "left_anti"
            ).union(changed),
        )


def stream_collection_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Sessionize page fetches by form to show where a collection run stalled.

    A gap of more than a minute ends a session, and a late-arriving page may merge two sessions.
    Maintains the ``sessions`` table in ``collection_sessions``.
    """
    fetch_events = read_stream(
        spark, input_dir, "report_pages", files_per_batch
    ).select(
        "form_id",
        col("fetched_at").alias("first_at"),
        col("fetched_at").alias("last_at"),
        lit(1).alias("n_pages"),
    )
    store_dir = f"{resolve_output_folder(spark, output_dir)}/collection_sessions"
    return run_stream(fetch_events, store_dir, _update_sessions, poll_every).read(
        SESSIONS
    )


def _update_sessions(store: TableStore, moments: DataFrame) -> None:
    store.rewrite(
        SESSIONS,
        touched_by=moments,
        change=lambda sessions: merge_session_intervals(
            sessions.unionByName(moments), SESSION_GAP_SECONDS
        ),
    )


def merge_session_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each form's intervals (``first_at, last_at, n_pages``) at most ``gap_seconds`` apart.

    Intervals that start in the same ``gap_seconds`` time bucket always merge, so they are
    pre-aggregated. The window then processes one row per bucket, regardless of page count.
    """
    session_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_pages").alias("n_pages"),
    ]
    window = Window.partitionBy("form_id").orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy("form_id", _time_bucket("first_at", gap_seconds))
        .agg(*session_aggs)
        .withColumn(
            "follows_pause",
            col("first_at") > prev_max_end + _seconds_interval(gap_seconds),
        )
        .withColumn("session_no", count_if("follows_pause").over(window))
        .groupBy("form_id", "session_no")
        .agg(*session_aggs)
        .drop("session_no")
    )


def stream_retry_outcomes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Match each failed response to its retry as pages arrive, and record the outcome.

    ``outcome`` is recovered, failed_again or not_retried, and is updated if the retry arrives late.
    Maintains the ``outcomes`` table in ``retry_outcomes``, along with an ``attempts`` table that
    has one metadata row per page.
    """
    attempts = read_stream(spark, input_dir, "report_pages", files_per_batch).select(
        "page_id", "location_seq", "fetched_at", has_failed(col("html")).alias("failed")
    )
    store_dir = f"{resolve_output_folder(spark, output_dir)}/retry_outcomes"
    store = run_stream(attempts, store_dir, _update_retry_outcomes, poll_every)
    return store.read(RETRY_OUTCOMES).drop("batch_no")


def _update_retry_outcomes(store: TableStore, arrived: DataFrame) -> None:
    with cached(arrived):
        store.append(ATTEMPTS, arrived)
        location_keys = arrived.select("location_seq").distinct()
        attempts = store.read(ATTEMPTS, touched_by=arrived).join(
            location_keys, "location_seq", "semi"
        )
        outcomes = compute_retry_outcomes(attempts, RETRY_WINDOW_SECONDS)
        store.append(
            RETRY_OUTCOMES, outcomes.withColumn("batch_no", lit(store.version))
        )


def compute_retry_outcomes(attempts: DataFrame, within_seconds: int) -> DataFrame:
    """Return each failed attempt with its retry, if any, and the outcome.

    A retry is the first strictly later attempt for the same location, at most ``within_seconds``
    after the failure, so it falls in the failure's time bucket or the next one. Each timestamp is
    therefore replicated to the previous bucket, which limits each window partition to two buckets
    of one location.
    """
    bucket = _time_bucket("fetched_at", within_seconds)
    window = Window.partitionBy("location_seq", "slot").orderBy("fetched_at")
    deadline = col("fetched_at") + _seconds_interval(within_seconds)
    is_within_deadline = lead("fetched_at").over(window) <= deadline
    retries = (
        attempts.groupBy("location_seq", "fetched_at")
        .agg(F.min(struct("page_id", "failed")).alias("attempt"))
        .withColumn("slot", explode(array(bucket, bucket - 1)))
        .withColumn("retry", when(is_within_deadline, lead("attempt").over(window)))
        .filter((col("slot") == bucket) & col("retry").isNotNull())
    )
    retry = col("retry")
    outcome = (
        when(retry.isNull(), "not_retried")
        .when(retry["failed"], "failed_again")
        .otherwise("recovered")
    )
    failures = attempts.filter("failed").join(
        retries, ["location_seq", "fetched_at"], "left"
    )
    return failures.select(
        "page_id",
        "location_seq",
        retry["page_id"].alias("retry_page_id"),
        outcome.alias("outcome"),
    )


def _seconds_interval(seconds: int) -> Column:
    return make_dt_interval(secs=lit(seconds))


def _time_bucket(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    elapsed = col(timestamp_col) - lit("0001-01-01").cast("timestamp_ntz")
    return floor(elapsed.cast("bigint") / bucket_seconds)
