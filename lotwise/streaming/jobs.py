"""Structured Streaming jobs that keep crawl and listing tables current.

Page store, frontier and current listings are stored tables with one row for
each url (``lotwise.sources.stored``): every micro-batch is merged into them.
The merge takes the best row of each url, so the result does not depend on
where batches begin, on the order of rows or on restarts, which repeat a batch.

Throttle alerts write the rows that a micro-batch changes under
``batch_id=<n>`` of an append-only log, overwriting that one partition, so a
batch replayed after a restart replaces its own output.

Windowed outcome counts use Spark's own stateful operators: deduplication on
(run_id, seq) and an hourly window aggregate, without a watermark so late
rows are never dropped; the state lives in the query's checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotwise.operators import crawl
from lotwise.operators.listings import current_listings
from lotwise.plans import crawl_jobs
from lotwise.schemas import FETCH_LOG, FRONTIER, LISTING, PAGE_FETCHES
from lotwise.session import is_directory, list_files, work_root
from lotwise.sources.stored import StoredTable
from lotwise.sources.tables import table_path

STREAM_VERSION = "v3"


def stream_dirs(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    """(checkpoint, sink) folders of a stream, stable per job and input root."""
    tag = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    base = f"{work_root(spark)}/lotwise/streams/{STREAM_VERSION}/{name}-{tag}"
    return f"{base}/checkpoint", f"{base}/sink"


def read_stream(spark: SparkSession, root: str, table: str, schema, batches: int = 1) -> DataFrame:
    """A stored table read as a stream of its files, in file order.

    Files that have piled up since the last run are taken in at most ``batches``
    micro-batches of as many files each.  Every micro-batch has costs of its own
    (a merge, a commit of the state), so their number must not grow with the
    table.  A table kept as one file is one batch.
    """
    path = table_path(root, table)
    reader = spark.readStream.schema(schema)
    if is_directory(spark, path):
        files = sum(not p.rsplit("/", 1)[1].startswith(("_", ".")) for p in list_files(spark, path))
        return reader.option("maxFilesPerTrigger", max(1, -(-files // batches))).parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def _write_batch(batch: DataFrame, batch_id: int, sink: str) -> None:
    batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def start_upsert(source: DataFrame, table: StoredTable, checkpoint: str) -> StreamingQuery:
    """Merge every micro-batch of ``source`` into ``table``, up to the end of what has arrived."""
    return (source.writeStream.foreachBatch(lambda batch, _: table.add(batch))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def page_store_stream_upsert(spark: SparkSession, root: str, checkpoint: str | None = None,
                             sink: str | None = None) -> DataFrame:
    """Keep the page store current from a stream of fetch attempts."""
    default_ckpt, default_sink = stream_dirs(spark, "page_store", root)
    pages = crawl_jobs.stored_pages(spark, sink or default_sink)
    start_upsert(read_stream(spark, root, "page_fetches", PAGE_FETCHES), pages, checkpoint or default_ckpt).awaitTermination()
    return pages.read()


def frontier_stream_merge(spark: SparkSession, root: str, checkpoint: str | None = None,
                          sink: str | None = None) -> DataFrame:
    """Merge a stream of URL discoveries into the frontier, first discovery winning."""
    default_ckpt, default_sink = stream_dirs(spark, "frontier", root)
    frontier = crawl_jobs.stored_frontier(spark, sink or default_sink)
    start_upsert(read_stream(spark, root, "frontier", FRONTIER), frontier, checkpoint or default_ckpt).awaitTermination()
    return frontier.read()


def crawl_progress_stream(spark: SparkSession, root: str, checkpoint: str | None = None,
                          sink: str | None = None) -> DataFrame:
    """Each site's crawl progress, from discoveries and fetch attempts that arrive as two streams in any order.

    Each stream keeps a stored table of its own, so neither waits for the
    other.  An attempt on an url that is discovered later is already there
    when the two tables are joined.
    """
    default_ckpt, default_sink = stream_dirs(spark, "crawl_progress", root)
    checkpoint, sink = checkpoint or default_ckpt, sink or default_sink
    frontier, pages = crawl_jobs.stored_frontier(spark, sink), crawl_jobs.stored_pages(spark, sink)
    running = [start_upsert(read_stream(spark, root, "frontier", FRONTIER), frontier, f"{checkpoint}/frontier"),
               start_upsert(read_stream(spark, root, "page_fetches", PAGE_FETCHES), pages, f"{checkpoint}/pages")]
    for query in running:
        query.awaitTermination()
    return crawl.crawl_progress(frontier.read(), crawl_jobs.current_statuses(pages))


def listings_stream_current(spark: SparkSession, root: str, checkpoint: str | None = None,
                            sink: str | None = None) -> DataFrame:
    """Keep the current version of every ad from a stream of listing exports (all 28 columns stored)."""
    default_ckpt, default_sink = stream_dirs(spark, "current_listings", root)
    ads = StoredTable(spark, sink or default_sink, LISTING, current_listings)
    start_upsert(read_stream(spark, root, "listings", LISTING), ads, checkpoint or default_ckpt).awaitTermination()
    return ads.read().select("url", "listing_id", "source_site", "scrape_timestamp", "price_lkr",
                             "views", "mileage_km", "year")


ALERTS_SCHEMA = ("run_id bigint, first_seq bigint, last_seq bigint, length bigint, "
                 "max_retry_after int, hard_limit boolean")


RUN_BUCKETS = 64
#: Micro-batches that a run of the alert stream makes at most: a restart goes on from the last one that was finished.
ALERT_BATCHES = 4


def _run_bucket():
    return F.pmod(F.xxhash64("run_id"), F.lit(RUN_BUCKETS)).cast("int").alias("run_bucket")


def throttle_alerts_stream(spark: SparkSession, root: str, checkpoint: str | None = None,
                           sink: str | None = None) -> DataFrame:
    """Alerts for long 429 streaks and hard rate limits, from the fetch log read as a stream.

    Each micro-batch appends its distinct fetch rows to a row log; the alerts
    of every run the batch touched are then recomputed from the log (so late
    rows join or split the streaks they belong to) and written to the alert
    log under the batch's id.  The current alerts of a run are those of the
    latest batch that touched it.

    The row log is partitioned by a hash bucket of ``run_id`` under each
    batch, so a batch reads only the buckets of the runs it touched (at most
    ``RUN_BUCKETS`` ids go to the driver), not the whole log.
    """
    default_ckpt, default_sink = stream_dirs(spark, "throttle_alerts", root)
    checkpoint, sink = checkpoint or default_ckpt, sink or default_sink
    rows_log, alerts_log = f"{sink}/rows", f"{sink}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = crawl.distinct_fetches(batch).withColumn("run_bucket", _run_bucket())
        (rows.write.mode("overwrite").partitionBy("run_bucket")
         .parquet(f"{rows_log}/batch_id={batch_id}"))
        touched = batch.select("run_id").distinct()
        buckets = [r[0] for r in touched.select(_run_bucket()).distinct().collect()]
        logged = (spark.read.schema(FETCH_LOG).option("basePath", rows_log).parquet(rows_log)
                  .where((F.col("batch_id") <= batch_id) & F.col("run_bucket").isin(buckets)))
        runs = logged.drop("batch_id", "run_bucket").join(touched, "run_id", "left_semi")
        alerts = crawl.throttle_alerts(crawl.throttle_streaks(runs))
        marked = (touched.join(alerts, "run_id", "left")
                  .select("run_id", "first_seq", "last_seq", "length", "max_retry_after", "hard_limit"))
        marked.write.mode("overwrite").parquet(f"{alerts_log}/batch_id={batch_id}")

    query = (read_stream(spark, root, "fetch_log", FETCH_LOG, ALERT_BATCHES).writeStream
             .foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    log = spark.read.parquet(alerts_log)
    latest = log.groupBy("run_id").agg(F.max("batch_id").alias("batch_id"))
    current = log.join(latest, ["run_id", "batch_id"]).where(F.col("first_seq").isNotNull())
    return current.select("run_id", "first_seq", "last_seq", "length", "max_retry_after", "hard_limit")


WINDOW_SCHEMA = ("source_site string, window_start timestamp_ntz, requests bigint, ok bigint, "
                 "throttled bigint, failed bigint")


def fetch_outcomes_windowed(spark: SparkSession, root: str, checkpoint: str | None = None,
                            sink: str | None = None) -> DataFrame:
    """Hourly fetch outcomes per site from the fetch log read as a stream.

    Deduplication and the window counts are Spark's stateful streaming
    operators; each micro-batch emits the windows it changed (update mode),
    which are written to a change log keyed by batch id.  The current count
    of a window is its latest emitted row.
    """
    default_ckpt, default_sink = stream_dirs(spark, "fetch_outcomes", root)
    checkpoint, sink = checkpoint or default_ckpt, sink or default_sink
    stream = read_stream(spark, root, "fetch_log", FETCH_LOG).dropDuplicates(["run_id", "seq"])
    counts = (stream.groupBy("source_site", F.window("logged_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("requests"), *crawl.outcome_counts())
              .select("source_site", F.col("w.start").alias("window_start"), "requests", "ok",
                      "throttled", "failed"))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(lambda df, batch_id: _write_batch(df, batch_id, sink))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    log = spark.read.parquet(sink)
    best = log.groupBy("source_site", "window_start").agg(
        F.max(F.struct("batch_id", "requests", "ok", "throttled", "failed")).alias("b"))
    return best.select("source_site", "window_start", F.col("b.requests").alias("requests"),
                       F.col("b.ok").alias("ok"), F.col("b.throttled").alias("throttled"),
                       F.col("b.failed").alias("failed"))
