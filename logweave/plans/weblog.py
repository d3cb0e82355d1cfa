"""Batch jobs over an access-log line table (``weblog_lines``) and the keyed fact store.

Each job takes the session and the folder that holds the tables (``<dir>/<table>.parquet``)
and returns its result as a DataFrame. Jobs that keep state write it to catalog tables in the
``logweave`` database before returning what they wrote.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import logline as L
from logweave.operators import accesslog as A
from logweave.operators import crawlers as C
from logweave.operators import facts as FT
from logweave.operators import features as FE
from logweave.operators import archive, redelivery, rollup, transitions
from logweave.operators.clustering import fit_two_means
from logweave.session import materialize, scratch_dir, use_utc
from logweave.sources.lines import read_table
from logweave.sources.sorted_table import SortedTable
from logweave.sources.tables import DEFAULT_DATABASE, append_batch, table_reload

LOG_TABLE = "weblog_lines"
FACT_STORE_TABLE = "fact_store"


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, LOG_TABLE)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.parse_requests(log_lines(spark, data_dir))


def _parse_once(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requests and malformed lines of the log, which is read and parsed once.

    Both come from one written table. Only malformed lines keep their text in it, so reading them
    back costs little beside the requests.
    """
    classified = A.classify_lines(A.drop_staging(lines)).where(F.col("kind") != A.KIND_DIRECTIVE)
    text = F.when(F.col("kind") == A.KIND_REJECT, F.col("line")).alias("line")
    parsed = materialize(classified.select(*A.REQUEST_COLUMNS, text, "reason", "kind"), "parsed-log")
    return A.requests_of(parsed), A.rejects_of(parsed)


def access_log_parse(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Requests of the complete log files, directives and malformed lines dropped; the
    malformed lines are written to the quarantine table (``request_rejects``) on the way."""
    parsed, rejects = _parse_once(log_lines(spark, data_dir))
    table_reload(rejects, "request_rejects", database)
    return parsed


def log_archive(spark: SparkSession, data_dir: str, path: str | None = None, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Rewrite the raw log as a clean archive by server and day, in the new folder ``path`` or one of this run.

    Malformed lines go to the quarantine table; staging files and directives are left out."""
    classified = A.classify_lines(A.drop_staging(log_lines(spark, data_dir))).where(F.col("kind") != A.KIND_DIRECTIVE)
    parsed = materialize(classified.select(*A.REJECT_COLUMNS, "ts", "kind"), "archive-lines")
    table_reload(A.rejects_of(parsed), "request_rejects", database)
    return archive.write_archive(archive.archive_lines(parsed.where(F.col("kind") == A.KIND_REQUEST)), path or scratch_dir(spark, "log-archive"))


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines with their reason: 'blank', 'short' or 'bad_time'."""
    return A.parse_rejects(log_lines(spark, data_dir))


def log_directives(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.log_directives(log_lines(spark, data_dir))


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.log_file_audit(log_lines(spark, data_dir))


def page_resource_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.page_resource_split(requests(spark, data_dir)).select("file_name", "line_no", "url", "is_page")


def client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.client_features(requests(spark, data_dir))


def distinct_client_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.distinct_client_pages(requests(spark, data_dir))


def pages_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.pages_per_client(requests(spark, data_dir))


def total_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.total_distinct_pages(requests(spark, data_dir))


def active_hours_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.active_hours_per_client(requests(spark, data_dir))


def resource_flag_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.resource_flag_per_client(requests(spark, data_dir))


def feature_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    r = requests(spark, data_dir)
    return FE.feature_left_join(FE.pages_per_client(r), FE.resource_flag_per_client(r),
                                FE.active_hours_per_client(r))


def page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    r = requests(spark, data_dir)
    return FE.page_coverage(FE.pages_per_client(r), FE.total_distinct_pages(r))


def log_batches(lines: DataFrame) -> DataFrame:
    """Number the complete log files from 0 in order of (file_time, file_name): one batch each.

    The window runs over the list of files, one row per file, not over lines.
    """
    from pyspark.sql import Window

    files = A.drop_staging(lines).groupBy("file_name").agg(F.max("file_time").alias("file_time"))
    w = Window.orderBy("file_time", "file_name")
    return files.select("file_name", (F.row_number().over(w) - 1).cast("bigint").alias("batch_id"))


def client_features_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawler features per client computed on each log file alone, as stream batches see them."""
    lines = log_lines(spark, data_dir)
    feats = FE.client_features_by(A.parse_requests(lines), ["file_name"])
    return feats.join(log_batches(lines), "file_name").select(
        "batch_id", "file_name", "ip", "page_ratio", "has_resource", "active_hours")


def approx_pages_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.approx_pages_per_client(requests(spark, data_dir))


def approx_total_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.approx_total_distinct_pages(requests(spark, data_dir))


def client_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.client_request_summary(requests(spark, data_dir))


def page_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.page_popularity(requests(spark, data_dir))


def hourly_page_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.hourly_page_activity(requests(spark, data_dir))


def resource_only_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.resource_only_clients(requests(spark, data_dir))


def fact_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.fact_key_conflicts(requests(spark, data_dir))


def fact_store_current(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return FT.fact_store_current(read_table(spark, data_dir, FACT_STORE_TABLE))


def _persisted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_features(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


def crawler_cluster_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres and sizes of the two-means split of the clients' features."""
    feats = _persisted_features(spark, data_dir)
    try:
        model = fit_two_means(feats)
        return model.centres_frame(spark)
    finally:
        feats.unpersist()


def crawler_cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """The within-cluster sum of squared distances of that split."""
    feats = _persisted_features(spark, data_dir)
    try:
        model = fit_two_means(feats)
        return spark.createDataFrame([(float(model.cost),)], "cost double")
    finally:
        feats.unpersist()


def _write_facts_and_rejects(spark: SparkSession, lines: DataFrame, facts_of, facts_table: str,
                             database: str) -> DataFrame:
    """Write the fact table built by ``facts_of(requests)`` and the quarantine of malformed lines."""
    parsed, rejects = _parse_once(lines)
    table_reload(rejects, "request_rejects", database)
    return table_reload(facts_of(parsed), facts_table, database)


def features_from_facts(facts: DataFrame) -> DataFrame:
    """Crawler features from the keyed fact table.

    Collapsing requests with the same (ip, local second, url) keeps every client's set of urls,
    of resource requests and of local hours, so these features equal those of the requests.
    """
    return FE.client_features(facts.select("ip", "url", L.hour_of_visit_time(F.col("visit_time")).alias("hour")))


def crawler_detection_batch(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The whole log as one batch: write the request fact table and the quarantine, cluster the
    clients and write the scored client table; return the scores."""
    lines = log_lines(spark, data_dir)
    facts = _write_facts_and_rejects(spark, lines, lambda r: FT.request_facts(r).select(*FT.FACT_COLUMNS),
                                     "request_facts", database)
    feats = features_from_facts(facts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_two_means(feats)
        scores = model.assign(feats.withColumn("batch_id", F.lit(0).cast("bigint"))).select(
            FT.surrogate_key("batch_id", "ip").alias("row_key"),
            "batch_id", "ip", "page_ratio", "has_resource", "active_hours",
            F.col("cluster").cast("int").alias("cluster"),
        )
        stored = append_batch(scores, "client_scores", database, batch=0)
    finally:
        feats.unpersist()
    return stored.where(F.col("batch_id") == 0).select("ip", "page_ratio", "has_resource", "active_hours", "cluster")


def crawler_like_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients of the crawler-like cluster (cluster 1) with their features; none with one cluster."""
    feats = _persisted_features(spark, data_dir)
    try:
        model = fit_two_means(feats)
        if model.k < 2:
            out = feats.where(F.lit(False))
        else:
            out = model.assign(feats).where(F.col("cluster") == 1)
        # Written once before the features are freed, so the result does not recompute them.
        return materialize(out.select("ip", "page_ratio", "has_resource", "active_hours"), "crawler_like_clients")
    finally:
        feats.unpersist()


def request_fact_rebuild(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Reset and reload the keyed fact table from the whole log read as one batch; quarantine rejects."""
    return _write_facts_and_rejects(spark, log_lines(spark, data_dir), FT.request_facts, "request_facts", database)


def log_fact_merge(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Merge the whole log, as one newer batch, into the current fact store; write the result."""
    current = FT.fact_store_current(read_table(spark, data_dir, FACT_STORE_TABLE))
    return _write_facts_and_rejects(spark, log_lines(spark, data_dir), lambda r: FT.log_fact_merge(current, r),
                                    "merged_facts", database)


def log_drop_directives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the complete log files without the '#' directive lines."""
    return A.drop_directives(A.drop_staging(log_lines(spark, data_dir))).select("file_name", "line_no", "line")


def log_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: local wall-clock time (UTC+8, no zone), its text form and its hour."""
    c = A.classify_lines(A.drop_staging(log_lines(spark, data_dir)))
    return c.where(F.col("kind") == A.KIND_REQUEST).select("file_name", "line_no", "local_ts", "visit_time", "hour")


def composite_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: its fact row key, ip || visit_time || url with no separator."""
    return FT.with_fact_key(requests(spark, data_dir)).select("file_name", "line_no", "row_key")


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log's request facts, as one newer batch, into the current fact store."""
    use_utc(spark)
    current = FT.fact_store_current(read_table(spark, data_dir, FACT_STORE_TABLE))
    updates = FT.with_fact_key(requests(spark, data_dir))
    return FT.keyed_upsert(current, updates, "row_key", FT.FACT_VALUES, order=("file_name", "line_no"))


def client_scores_table(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The scored client table after a whole-log run: one row per client and batch under a
    key derived from both."""
    crawler_detection_batch(spark, data_dir, database)
    return spark.table(f"`{database}`.`client_scores`").select(
        "row_key", "batch_id", "ip", "page_ratio", "has_resource", "active_hours", "cluster")


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's sessions (idle gaps over 30 minutes end one): times, requests, page requests."""
    return FE.client_sessions(requests(spark, data_dir))


def status_mix_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: requests and the counts and shares of 4xx and 5xx responses."""
    return FE.status_mix_per_client(requests(spark, data_dir))


def _labelled_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client with page requests and its cluster, written once so that all reads see one fit."""
    feats = _persisted_features(spark, data_dir)
    try:
        return materialize(fit_two_means(feats).assign(feats).select("ip", "cluster"), "labelled-clients")
    finally:
        feats.unpersist()


def crawler_agent_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """User agents and robots.txt fetches of each crawler-like client, to explain its label."""
    return C.agent_profile(log_lines(spark, data_dir), crawler_like_clients(spark, data_dir))


def page_readership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: requests by crawler-like clients and by readers, and distinct readers."""
    return C.page_readership(requests(spark, data_dir), _labelled_clients(spark, data_dir))


def crawler_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the crawler labels against clients that fetch robots.txt."""
    return C.label_agreement(requests(spark, data_dir), _labelled_clients(spark, data_dir))


def client_peak_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's busiest 60 seconds, to set request limits by."""
    return C.peak_minute(requests(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click paths through the site: how often clients go from one page straight to the next."""
    return transitions.page_transitions(requests(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log files whose requests arrived before under another name, whole or in part."""
    return redelivery.redelivered_files(log_lines(spark, data_dir))


def page_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages keep the server busy and make people wait."""
    return A.response_times(log_lines(spark, data_dir))


def client_feature_rollup(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Each client's features for the week ending on each day, from stored daily summaries.

    The summaries go to the tables ``client_days`` and ``page_days``; ``rollup.features_of_days`` answers
    other ranges from them."""
    parsed = requests(spark, data_dir)
    clients = table_reload(rollup.client_days(parsed), "client_days", database)
    pages = table_reload(rollup.page_days(parsed), "page_days", database)
    return materialize(rollup.features_of_days(clients, pages, pages), "client-weeks")


def client_crawler_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's features and label in the stored requests and in the new log, to find clients that turned crawler-like."""
    sides = {"before": features_from_facts(fact_store_current(spark, data_dir)), "after": client_features(spark, data_dir)}
    labelled = []
    for side, features in sides.items():
        held = features.persist(StorageLevel.MEMORY_AND_DISK)
        columns = [*FE.FEATURE_COLUMNS, "cluster"]
        scores = fit_two_means(held).assign(held).withColumn("cluster", F.col("cluster").cast("int"))
        labelled.append(materialize(scores.select("ip", *[F.col(c).alias(f"{side}_{c}") for c in columns]), f"clients-{side}"))
        held.unpersist()
    return labelled[0].join(labelled[1], "ip", "full")


def request_prefix_scan(spark: SparkSession, data_dir: str, ip: str = "198.51.100.23") -> DataFrame:
    """Everything that one client ever requested, read from the stored requests in key order by the beginning of its keys."""
    table = SortedTable(spark, scratch_dir(spark, "requests-by-key"), "row_key")
    table.write(log_fact_merge(spark, data_dir), rows_per_file=100_000)
    return table.with_prefix(ip).where(F.col("ip") == ip)
