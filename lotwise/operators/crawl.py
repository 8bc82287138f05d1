"""Crawl-table jobs: links from index pages, pagination trimming, frontier and
page-store merges, pending work, fetch sampling, page compaction and fetch-log
audits.

Merges are associative "keep the best row per key" aggregates (a max or min
over a struct whose leading fields are the ordering), so merging a batch twice,
merging batches in any order, or merging the output with itself changes
nothing, and a hot key is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.urls import (anchor_hrefs, cut_query_fragment, is_ad_url, is_blocked,
                                    resolve_href, site_root, strip_hidden)
from lotwise.functions.vocab import CATEGORY_HINTS
from lotwise.functions.text import vocabulary_lookup

AD_PATH_MARKERS = {"listly": "/en/ad/", "motorbay": "/buy/"}


def page_hrefs(pages: DataFrame, keep=("crawl_id", "url", "source_site")) -> DataFrame:
    """One row per anchor href of each page, resolved against the page's site root."""
    return (pages.select(*keep, F.explode_outer(anchor_hrefs(F.col("html"))).alias("href"))
            .where(F.col("href").isNotNull())
            .withColumn("resolved", resolve_href(F.col("href"), site_root(F.col("source_site")))))


def flag_blocked_urls(index_pages: DataFrame) -> DataFrame:
    """Every distinct resolved (uncut) anchor URL with its site's crawl-policy decision."""
    hrefs = page_hrefs(index_pages.where(F.col("html").isNotNull()), keep=("source_site",))
    urls = hrefs.select(F.col("resolved").alias("url"), "source_site").distinct()
    return urls.withColumn("blocked", is_blocked(F.col("url"), F.col("source_site")))


def extract_links(index_pages: DataFrame) -> DataFrame:
    """Distinct allowed ad URLs linked from each fetched index page (status 200, with html)."""
    fetched = index_pages.where((F.col("status") == 200) & F.col("html").isNotNull() & (F.col("html") != ""))
    hrefs = page_hrefs(fetched)
    cut = hrefs.select("crawl_id", F.col("url").alias("page_url"), "source_site",
                       cut_query_fragment(F.col("resolved")).alias("ad_url"))
    return cut.where(is_ad_url(F.col("ad_url"), F.col("source_site"))).distinct()


def trim_pagination(index_pages: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Keep each category's pages before its first failed, empty or link-free page.

    A category has at most the crawl's page limit of rows, so the cut point is
    a small grouped minimum joined back; no window over the whole table.
    """
    pages = index_pages.dropDuplicates(["crawl_id", "url"])
    links = links if links is not None else extract_links(pages)
    per_page = links.groupBy("crawl_id", "page_url").agg(F.count(F.lit(1)).alias("_links"))
    flagged = (pages.join(per_page, (pages.crawl_id == per_page.crawl_id) & (pages.url == per_page.page_url), "left")
               .select(pages["*"], F.col("_links")))
    bad = ((F.col("status") != 200) | F.col("html").isNull() | (F.col("html") == "")
           | (F.coalesce(F.col("_links"), F.lit(0)) == 0))
    key = ["crawl_id", "source_site", "category"]
    cut = flagged.groupBy(*key).agg(F.min(F.when(bad, F.col("page"))).alias("_first_bad"))
    kept = (flagged.join(cut, key)
            .where(F.col("_first_bad").isNull() | (F.col("page") < F.col("_first_bad"))))
    hint = F.coalesce(vocabulary_lookup(F.col("category"), CATEGORY_HINTS), F.lit(""))
    return kept.select(*key, "page", hint.alias("body_hint"), F.col("url").alias("page_url"),
                       "fetched_at")


def merge_frontier(discoveries: DataFrame) -> DataFrame:
    """One row per exact url: the earliest discovery, preferring a non-empty hint, then the smallest."""
    best = F.min(F.struct(F.col("discovered_at"), (F.col("body_type") == "").alias("_empty"),
                          F.col("body_type"), F.col("source_site"))).alias("_b")
    return (discoveries.groupBy("url").agg(best)
            .select("url", "_b.source_site", "_b.body_type", "_b.discovered_at"))


def upsert_pages(attempts: DataFrame, html: bool = True) -> DataFrame:
    """Latest fetch per url wins (ties: larger status, longer html); 429 and 0 keep no html.

    Without ``html`` the pages themselves are neither read nor shuffled.
    """
    if not html:
        latest = F.max(F.struct("fetched_at", "status", "source_site")).alias("_b")
        return attempts.groupBy("url").agg(latest).select("url", "_b.source_site", "_b.status", "_b.fetched_at")
    stored_html = F.when(F.col("status").isin(429, 0), None).otherwise(F.col("html"))
    best = F.max(F.struct(F.col("fetched_at"), F.col("status"), F.length(F.col("html")).alias("_len"),
                          stored_html.alias("html"), F.col("source_site"))).alias("_b")
    return (attempts.groupBy("url").agg(best)
            .select("url", "_b.source_site", "_b.status", "_b.fetched_at", "_b.html"))


def with_last_status(frontier: DataFrame, page_store: DataFrame) -> DataFrame:
    """The frontier, one row for each url, with the status of its current page and whether it is still to be fetched."""
    status = page_store.select("url", F.col("status").alias("last_status"))
    return frontier.join(status, "url", "left").withColumn(
        "pending", F.col("last_status").isNull() | (F.col("last_status") != 200))


def pending_urls(frontier: DataFrame, page_store: DataFrame) -> DataFrame:
    """Each frontier url with the status of its current page and whether it still needs fetching."""
    return with_last_status(merge_frontier(frontier), page_store).select("url", "source_site", "last_status", "pending")


def sample_fetch_batch(frontier: DataFrame, page_store: DataFrame, n: int = 500,
                       seed: int = 42) -> DataFrame:
    """Up to ``n`` pending urls, each equally likely, reproducible from ``seed``.

    Every url gets a pseudo-random key from a hash of (seed, url); the ``n``
    smallest keys are a uniform sample without replacement that depends only on
    the stored tables and the seed.  Spark plans the order-and-limit as a
    per-task top-n followed by a merge of n rows per task.
    """
    pending = with_last_status(merge_frontier(frontier), page_store).where("pending")
    key = F.xxhash64(F.lit(str(seed)), F.col("url"))
    return (pending.select("url", "source_site", "body_type", key.alias("_k"))
            .orderBy("_k", "url").limit(n).drop("_k"))


def select_detail_pages(page_store: DataFrame, frontier: DataFrame,
                        markers: dict = AD_PATH_MARKERS) -> DataFrame:
    """Current status-200 ad pages with the hint of their first discovery ("" if none)."""
    lowered = F.lower(F.col("url"))
    is_ad = F.lit(False)
    for site, marker in markers.items():
        is_ad = is_ad | ((F.col("source_site") == site) & lowered.contains(marker))
    pages = page_store.where((F.col("status") == 200) & is_ad)
    hints = merge_frontier(frontier).select("url", F.col("body_type").alias("_hint"))
    return (pages.join(hints, "url", "left")
            .select("url", "source_site", F.coalesce(F.col("_hint"), F.lit("")).alias("body_type"),
                    "fetched_at", "html"))


def compact_pages(page_store: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Strip hidden elements and comments from stored html and measure the saving; ``keep`` names further columns."""
    compacted = strip_hidden(F.col("html"))
    return page_store.select(
        "url", *keep, compacted.alias("html"),
        F.length(F.col("html")).cast("bigint").alias("chars_before"),
        F.length(compacted).cast("bigint").alias("chars_after"),
        F.coalesce(F.col("html") != compacted, F.lit(False)).alias("changed"))


def compaction_report(compacted: DataFrame) -> DataFrame:
    return compacted.agg(F.count_if("changed").alias("pages_changed"),
                         F.sum(F.col("chars_before") - F.col("chars_after")).alias("chars_saved"))


def distinct_fetches(fetch_log: DataFrame) -> DataFrame:
    """Fetch-log rows repeated with the same (run_id, seq) are copies; keep one."""
    return fetch_log.dropDuplicates(["run_id", "seq"])


def outcome_counts():
    ok = (F.col("status") == 200) & ((F.col("source_site") != "motorbay") | F.coalesce(F.col("has_body"), F.lit(False)))
    return [F.count_if(ok).alias("ok"), F.count_if(F.col("status") == 429).alias("throttled"),
            F.count_if(~ok & (F.col("status") != 429)).alias("failed")]


def fetch_summary(fetch_log: DataFrame, pending: DataFrame) -> DataFrame:
    """Outcome counts per site over the whole log, with frontier urls still outstanding."""
    counts = distinct_fetches(fetch_log).groupBy("source_site").agg(*outcome_counts())
    outstanding = pending.groupBy("source_site").agg(F.count_if("pending").alias("outstanding"))
    joined = counts.join(outstanding, "source_site", "full")
    return joined.select("source_site", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                          for c in ["ok", "throttled", "failed", "outstanding"]])


SEQ_CHUNK = 1 << 16


def throttle_streaks(fetch_log: DataFrame, chunk: int = SEQ_CHUNK) -> DataFrame:
    """Running count of consecutive 429 answers per run, in seq order, with the streak's first seq.

    A run is cut into chunks of ``chunk`` consecutive seq values, so a run
    holding a third of the log is still spread over many tasks.  Inside a
    chunk the streak is counted from the last non-429 row; rows before the
    chunk's first break add the streak carried in from earlier chunks, taken
    from a per-chunk summary that has one row per chunk.
    """
    rows = distinct_fetches(fetch_log).withColumns({
        "_chunk": F.floor(F.col("seq") / chunk),
        "_hit": (F.col("status") == 429).cast("int"),
    })
    in_chunk = Window.partitionBy("run_id", "_chunk").orderBy("seq")
    rows = rows.withColumn("_breaks", F.sum(1 - F.col("_hit")).over(
        in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    in_group = Window.partitionBy("run_id", "_chunk", "_breaks").orderBy("seq")
    rows = rows.withColumns({
        "_local": F.when(F.col("_hit") == 1, F.sum("_hit").over(
            in_group.rowsBetween(Window.unboundedPreceding, 0))).otherwise(F.lit(0)),
        "_local_start": F.min(F.when(F.col("_hit") == 1, F.col("seq"))).over(
            Window.partitionBy("run_id", "_chunk", "_breaks")),
    })

    # One row per chunk: does it contain a break, and its trailing 429 run.
    rows = rows.withColumn("_last_break", F.max(F.when(F.col("_hit") == 0, F.col("seq"))).over(
        Window.partitionBy("run_id", "_chunk")))
    trailing = (F.col("_hit") == 1) & (F.col("seq") > F.coalesce(F.col("_last_break"), F.lit(-1)))
    summary = rows.groupBy("run_id", "_chunk").agg(
        F.max(F.col("_last_break").isNotNull()).alias("_has_break"),
        F.count_if(trailing).alias("_trail"),
        F.min(F.when(trailing, F.col("seq"))).alias("_trail_start"))
    by_chunk = Window.partitionBy("run_id").orderBy("_chunk")
    summary = summary.withColumn("_g", F.sum(F.col("_has_break").cast("int")).over(
        by_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    in_g = Window.partitionBy("run_id", "_g").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumns({
        "_cum": F.sum("_trail").over(in_g),
        "_start": F.first("_trail_start", ignorenulls=True).over(in_g),
    })
    carry = summary.select(
        "run_id", "_chunk",
        F.coalesce(F.lag("_cum").over(by_chunk), F.lit(0)).alias("_carry"),
        F.lag("_start").over(by_chunk).alias("_carry_start"))

    out = rows.join(carry, ["run_id", "_chunk"])
    before_break = F.col("_breaks") == 0
    streak = F.when(F.col("_hit") == 0, F.lit(0)).when(
        before_break, F.col("_local") + F.col("_carry")).otherwise(F.col("_local"))
    start = F.when(F.col("_hit") == 0, None).when(
        before_break & (F.col("_carry") > 0), F.col("_carry_start")).otherwise(F.col("_local_start"))
    return out.select("run_id", "seq", "url", "status", "retry_after", "has_body", "logged_at",
                      "source_site", streak.cast("int").alias("streak"), start.alias("streak_start"))


def throttle_report(streaks: DataFrame, long_streak: int = 5, hard_limit_s: int = 900) -> DataFrame:
    return streaks.select("run_id", "seq", "status", "streak",
                          (F.col("streak") >= long_streak).alias("long_streak"),
                          F.coalesce(F.col("retry_after") > hard_limit_s, F.lit(False)).alias("hard_limit"))


def crawl_health_report(streaks: DataFrame, long_streak: int = 5, hard_limit_s: int = 900) -> DataFrame:
    """Per run: requests, outcomes, longest 429 streak, streaks of five or more, hard limits."""
    return streaks.groupBy("run_id").agg(
        F.min("source_site").alias("source_site"),
        F.count(F.lit(1)).alias("requests"),
        *outcome_counts(),
        F.max("streak").cast("bigint").alias("longest_streak"),
        F.count_if(F.col("streak") == long_streak).alias("streaks_5"),
        F.coalesce(F.max(F.col("retry_after") > hard_limit_s), F.lit(False)).alias("hard_limit"),
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"))


def throttle_alerts(streaks: DataFrame, long_streak: int = 5, hard_limit_s: int = 900) -> DataFrame:
    """One row per maximal 429 streak that is long or carries a hard Retry-After limit."""
    per = (streaks.where(F.col("status") == 429)
           .groupBy("run_id", F.col("streak_start").alias("first_seq"))
           .agg(F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("length"),
                F.max("retry_after").alias("max_retry_after")))
    hard = F.coalesce(F.col("max_retry_after") > hard_limit_s, F.lit(False))
    return (per.withColumn("hard_limit", hard)
            .where((F.col("length") >= long_streak) | F.col("hard_limit"))
            .select("run_id", "first_seq", "last_seq", "length", "max_retry_after", "hard_limit"))


def crawl_progress(frontier: DataFrame, page_store: DataFrame) -> DataFrame:
    """Per site: urls known, live (current page has status 200), failed and never fetched, and the latest fetch of a known url.

    Both tables hold one row for each url; pages of unknown urls count nowhere.
    """
    pages = page_store.select("url", "status", "fetched_at")
    fetched, live = F.col("fetched_at").isNotNull(), F.coalesce(F.col("status") == 200, F.lit(False))
    return frontier.select("url", "source_site").join(pages, "url", "left").groupBy("source_site").agg(
        F.count("*").alias("known"), F.count_if(live).alias("live"), F.count_if(fetched & ~live).alias("failed"),
        F.count_if(~fetched).alias("unfetched"), F.max("fetched_at").alias("last_fetch"))
