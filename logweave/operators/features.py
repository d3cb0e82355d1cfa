"""Per-client behaviour features over parsed requests, and the traffic summaries built beside them.

The three crawler features of a client are

* ``page_ratio``   its distinct page urls over all distinct page urls of the batch,
* ``has_resource`` 1 when it requested any resource, else 0,
* ``active_hours`` the number of distinct local hours of day among its page requests.

Only clients with at least one page request get a feature row. Urls compare exactly, so
'/a.aspx' and '/A.ASPX' are two pages.

The separate building blocks (distinct pages, page counts, flags, hours, the left joins and the
page share) are kept as operators of their own; :func:`client_features` computes the same
result in one grouped pass: requests are first reduced to distinct (client, url) pairs, which
spreads a hot client over many partitions, and the per-client row and the global page total are
both derived from that one reduction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import logline as L

FEATURE_COLUMNS = ["page_ratio", "has_resource", "active_hours"]


def _with_page_flag(requests: DataFrame, suffix: str = L.PAGE_SUFFIX) -> DataFrame:
    if "is_page" in requests.columns:
        return requests
    return requests.withColumn("is_page", L.is_page(F.col("url"), suffix))


def page_requests(requests: DataFrame, suffix: str = L.PAGE_SUFFIX) -> DataFrame:
    return _with_page_flag(requests, suffix).where(F.col("is_page"))


def distinct_client_pages(requests: DataFrame, suffix: str = L.PAGE_SUFFIX) -> DataFrame:
    """Distinct (ip, url) pairs over page requests."""
    return page_requests(requests, suffix).select("ip", "url").distinct()


def pages_per_client(requests: DataFrame, suffix: str = L.PAGE_SUFFIX) -> DataFrame:
    """Exact number of distinct page urls per client with page requests."""
    return (
        distinct_client_pages(requests, suffix)
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("page_count"))
    )


def total_distinct_pages(requests: DataFrame, suffix: str = L.PAGE_SUFFIX) -> DataFrame:
    """One row: the number of distinct page urls, 0 when there is none."""
    return page_requests(requests, suffix).agg(F.count_distinct("url").alias("total_pages"))


def active_hours_per_client(requests: DataFrame, suffix: str = L.PAGE_SUFFIX) -> DataFrame:
    """Distinct local hours of day with a page request, per client (1 to 24).

    Hours are OR-ed into a 24-bit mask and the bits counted, which needs no second distinct
    aggregation and no row replication.
    """
    return (
        page_requests(requests, suffix)
        .groupBy("ip")
        .agg(F.bit_count(F.bit_or(L.hour_bit(F.col("hour")))).cast("bigint").alias("active_hours"))
    )


def resource_flag_per_client(requests: DataFrame, suffix: str = L.PAGE_SUFFIX) -> DataFrame:
    """has_resource = 1 for each client with any resource request; other clients have no row."""
    return (
        _with_page_flag(requests, suffix)
        .where(~F.col("is_page"))
        .groupBy("ip")
        .agg(F.lit(1).alias("has_resource"))
    )


def feature_left_join(pages: DataFrame, flags: DataFrame, hours: DataFrame) -> DataFrame:
    """Left-join resource flags and active hours onto page counts; a missing value becomes 0."""
    return (
        pages.join(flags, "ip", "left")
        .join(hours, "ip", "left")
        .select(
            "ip",
            "page_count",
            F.coalesce(F.col("has_resource"), F.lit(0)).cast("int").alias("has_resource"),
            F.coalesce(F.col("active_hours"), F.lit(0)).cast("bigint").alias("active_hours"),
        )
    )


def page_coverage(pages: DataFrame, total: DataFrame) -> DataFrame:
    """page_ratio = page_count / total_pages, with the total as a scalar subquery (no join)."""
    t = total.select(F.col("total_pages").cast("double")).scalar()
    return pages.select("ip", (F.col("page_count").cast("double") / t).alias("page_ratio"))


def _client_url_pairs(requests: DataFrame, by: Sequence[str], suffix: str) -> DataFrame:
    """Distinct (by..., ip, url) with the page flag and a mask of the local hours of its page requests."""
    r = _with_page_flag(requests, suffix)
    return r.groupBy(*by, "ip", "url").agg(
        F.max("is_page").alias("is_page"),
        F.bit_or(F.when(F.col("is_page"), L.hour_bit(F.col("hour")))).alias("hours_mask"),
    )


def _features_from_pairs(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        pairs.groupBy(*by, "ip")
        .agg(
            F.count_if(F.col("is_page")).alias("page_count"),
            F.max((~F.col("is_page")).cast("int")).alias("has_resource"),
            F.bit_count(F.bit_or("hours_mask")).cast("bigint").alias("active_hours"),
        )
        .where(F.col("page_count") > 0)
    )


def client_features(requests: DataFrame, suffix: str = L.PAGE_SUFFIX) -> DataFrame:
    """The three crawler features per client, over all given requests as one batch."""
    pairs = _client_url_pairs(requests, (), suffix)
    per_ip = _features_from_pairs(pairs, ())
    # The page total reads the same (client, url) reduction. Referring to hours_mask (never NULL
    # on a page) keeps that reduction identical in both places, so Spark reuses its shuffle
    # instead of parsing the log a second time.
    pages = pairs.where(F.col("is_page") & F.col("hours_mask").isNotNull())
    total = pages.agg(F.count_distinct("url").cast("double")).scalar()
    return per_ip.select(
        "ip",
        (F.col("page_count").cast("double") / total).alias("page_ratio"),
        F.col("has_resource").cast("int"),
        "active_hours",
    )


def client_features_by(requests: DataFrame, by: Sequence[str], suffix: str = L.PAGE_SUFFIX) -> DataFrame:
    """The crawler features per client within each group of ``by`` (for example one log file).

    Each group has its own page total; the totals, one row per group, are joined back on ``by``.
    """
    by = list(by)
    pairs = _client_url_pairs(requests, by, suffix)
    per_ip = _features_from_pairs(pairs, by)
    # As in client_features: hours_mask keeps the two uses of the reduction identical, so its
    # shuffle is computed once.
    pages = pairs.where(F.col("is_page") & F.col("hours_mask").isNotNull())
    totals = pages.groupBy(*by).agg(F.count_distinct("url").alias("total_pages"))
    return per_ip.join(totals, by).select(
        *by,
        "ip",
        (F.col("page_count").cast("double") / F.col("total_pages").cast("double")).alias("page_ratio"),
        F.col("has_resource").cast("int"),
        "active_hours",
    )


def client_request_summary(requests: DataFrame, suffix: str = L.PAGE_SUFFIX) -> DataFrame:
    """Requests, page and resource requests, distinct pages, first and last time per client."""
    r = _with_page_flag(requests, suffix)
    return r.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("is_page")).alias("page_requests"),
        F.count_if(~F.col("is_page")).alias("resource_requests"),
        F.count_distinct(F.when(F.col("is_page"), F.col("url"))).alias("distinct_pages"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def page_popularity(requests: DataFrame, suffix: str = L.PAGE_SUFFIX) -> DataFrame:
    """Page requests and distinct clients per page url."""
    return (
        page_requests(requests, suffix)
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("clients"))
    )


def hourly_page_activity(requests: DataFrame, suffix: str = L.PAGE_SUFFIX) -> DataFrame:
    """Page requests and distinct clients per local hour of day, all days together."""
    return (
        page_requests(requests, suffix)
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("page_requests"), F.count_distinct("ip").alias("clients"))
    )


def resource_only_clients(requests: DataFrame, suffix: str = L.PAGE_SUFFIX) -> DataFrame:
    """Clients with requests but no page request, with their request counts."""
    r = _with_page_flag(requests, suffix)
    return (
        r.groupBy("ip")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("is_page")).alias("pages"))
        .where(F.col("pages") == 0)
        .select("ip", "requests")
    )


# DataSketches HLL sizes (log2 of the bucket count). A global count uses 2^16 buckets, about
# 0.4% standard error, so the allowed 2% is five deviations; a sketch is 32 KB per task.
# Per-client sketches use 2^14 buckets (about 0.8%, the allowed 5% is over six deviations);
# small sets stay in the sketch's exact-coupon mode, so light clients are counted exactly.
GLOBAL_LG_K = 16
PER_GROUP_LG_K = 14


def approx_total_distinct_pages(requests: DataFrame, suffix: str = L.PAGE_SUFFIX,
                                lg_k: int = GLOBAL_LG_K) -> DataFrame:
    """Estimated number of distinct page urls, from one HLL sketch per task merged once."""
    return page_requests(requests, suffix).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("url", lg_k)).cast("double").alias("total_pages_est")
    )


def approx_pages_per_client(requests: DataFrame, suffix: str = L.PAGE_SUFFIX,
                            lg_k: int = PER_GROUP_LG_K) -> DataFrame:
    """Estimated distinct page urls per client: a fixed-size sketch per client instead of a
    shuffle of every distinct (client, url) pair, which matters for heavy crawlers."""
    return (
        page_requests(requests, suffix)
        .groupBy("ip")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("url", lg_k)).cast("double").alias("page_count_est"))
    )


def feature_vector_columns() -> list[Column]:
    return [F.col(c).cast("double") for c in FEATURE_COLUMNS]


# Idle time that ends a client's session.
SESSION_GAP_MINUTES = 30


def client_sessions(requests: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES,
                    suffix: str = L.PAGE_SUFFIX) -> DataFrame:
    """Split each client's requests into sessions at idle gaps longer than ``gap_minutes``.

    One row per (ip, session), sessions numbered from 0 in time order, with first and last
    request time, requests and page requests.

    Requests are first reduced to the occupied gap-wide time buckets of each client (first and
    last second, counts), which combines map-side and spreads a hot client over many tasks.
    Two requests in one bucket are less than a gap apart, so sessions can only break between
    consecutive occupied buckets, at a gap from the last request of one to the first of the
    next. That test runs as a window over the bucket summaries of a client, whose number is
    bounded by the time span (336 a week for 30 minutes), not by its requests.
    """
    from pyspark.sql import Window

    g = int(gap_minutes) * 60
    r = _with_page_flag(requests, suffix).select("ip", "is_page", F.unix_seconds("ts").alias("_s"))
    buckets = r.groupBy("ip", F.floor(F.col("_s") / g).alias("_b")).agg(
        F.min("_s").alias("_first"),
        F.max("_s").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("is_page")).alias("_pages"),
    )
    w = Window.partitionBy("ip").orderBy("_b")
    prev = F.lag("_last").over(w)
    starts = buckets.withColumn("_new", F.when(prev.isNull() | (F.col("_first") - prev > g), 1).otherwise(0))
    numbered = starts.withColumn(
        "session", (F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1).cast("bigint"))
    return numbered.groupBy("ip", "session").agg(
        F.timestamp_seconds(F.min("_first")).alias("start_ts"),
        F.timestamp_seconds(F.max("_last")).alias("end_ts"),
        F.sum("_n").cast("bigint").alias("requests"),
        F.sum("_pages").cast("bigint").alias("page_requests"),
    )


def status_mix_per_client(requests: DataFrame) -> DataFrame:
    """Per client: requests, client errors (4xx) and server errors (5xx) and their shares.

    A status counts only when it is a three-digit code; a field shifted by spaces in the agent
    counts as neither.
    """
    status = F.col("status")
    client_err = status.rlike(r"\A4[0-9]{2}\z")
    server_err = status.rlike(r"\A5[0-9]{2}\z")
    return (
        requests.groupBy("ip")
        .agg(F.count(F.lit(1)).alias("requests"),
             F.count_if(client_err).alias("client_errors"),
             F.count_if(server_err).alias("server_errors"))
        .select("ip", "requests", "client_errors", "server_errors",
                (F.col("client_errors") / F.col("requests")).alias("client_error_share"),
                (F.col("server_errors") / F.col("requests")).alias("server_error_share"))
    )
