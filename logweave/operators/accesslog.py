"""Access-log parsing: line classification, requests, rejects, directives and file audits.

One pass of built-in expressions classifies every line as a directive ('#...'), a request or a
malformed line, so that requests and their quarantine come from the same plan and can be
written together from one persisted frame.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from logweave.functions import logline as L

REQUEST_COLUMNS = ["file_name", "line_no", "ip", "ts", "visit_time", "hour", "method", "url", "query", "status"]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]

KIND_DIRECTIVE = "directive"
KIND_REQUEST = "request"
KIND_REJECT = "reject"

_observations = itertools.count()


def drop_staging(lines: DataFrame) -> DataFrame:
    """Keep lines of complete files only; hidden, '_' and '._COPYING_' files are staging copies."""
    return lines.where(~L.staging_file(F.col("file_name")))


def drop_directives(lines: DataFrame) -> DataFrame:
    """Drop lines whose first character is '#'."""
    return lines.where(~F.coalesce(L.is_directive(F.col("line")), F.lit(False)))


def classify_lines(lines: DataFrame, offset_hours: int = L.LOCAL_OFFSET_HOURS,
                   observation: Observation | None = None) -> DataFrame:
    """Classify each line and parse the request fields.

    Adds ``kind`` ('directive', 'request' or 'reject'), ``reason`` for rejects ('blank', 'short'
    or 'bad_time') and the request columns (NULL on other lines). Other input columns are kept.
    The counts of lines, requests, rejects and directives are observed as query metrics, into
    ``observation`` when one is given.

    The work is staged in successive projections (split once, then the time fields, then the
    validity test), each step referring to the previous step's columns. Catalyst keeps such
    projections apart when collapsing them would repeat a costly expression, so every line is
    split and parsed once however many columns use the result.
    """
    keep = list(lines.columns)
    f = F.col("_f")
    staged = (
        lines.withColumn("_line", F.coalesce(F.col("line"), F.lit("")))
        .withColumn("_f", L.fields(F.col("_line")))
    )
    staged = staged.select("*", *[c.alias(n) for n, c in zip(("_utc", "_local"), L.local_wallclock(f, offset_hours))])
    staged = staged.select(
        "*",
        L.is_directive(F.col("_line")).alias("_directive"),
        (F.size(f) < L.MIN_FIELDS).alias("_short"),
    ).withColumn("_ok", ~F.col("_directive") & ~F.col("_short") & F.col("_utc").isNotNull())
    ok = F.col("_ok")
    kind = (
        F.when(F.col("_directive"), F.lit(KIND_DIRECTIVE))
        .when(ok, F.lit(KIND_REQUEST))
        .otherwise(F.lit(KIND_REJECT))
    )
    reason = (
        F.when(F.col("_directive") | ok, F.lit(None).cast("string"))
        .when(F.col("_line") == "", F.lit("blank"))
        .when(F.col("_short"), F.lit("short"))
        .otherwise(F.lit("bad_time"))
    )

    def req(c):
        return F.when(ok, c)

    classified = staged.select(
        *keep,
        kind.alias("kind"),
        reason.alias("reason"),
        req(L.field(f, L.IP_FIELD)).alias("ip"),
        req(F.col("_utc")).alias("ts"),
        req(F.col("_local")).alias("local_ts"),
        req(L.visit_time(F.col("_local"))).alias("visit_time"),
        req(F.hour(F.col("_local"))).alias("hour"),
        req(L.field(f, L.METHOD_FIELD)).alias("method"),
        req(L.field(f, L.URL_FIELD)).alias("url"),
        req(L.field(f, L.QUERY_FIELD)).alias("query"),
        req(L.field(f, L.STATUS_FIELD)).alias("status"),
    )
    # Line counts per kind are observed as query metrics. The observation also keeps later
    # filters on ``kind`` above this point: pushed below, they would re-parse every line.
    return classified.observe(
        observation if observation is not None else f"log_lines_{next(_observations)}",
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == KIND_REQUEST).alias("requests"),
        F.count_if(F.col("kind") == KIND_REJECT).alias("rejects"),
        F.count_if(F.col("kind") == KIND_DIRECTIVE).alias("directives"),
    )


def requests_of(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return classified.where(F.col("kind") == KIND_REQUEST).select(*extra, *REQUEST_COLUMNS)


def rejects_of(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return classified.where(F.col("kind") == KIND_REJECT).select(*extra, *REJECT_COLUMNS)


def parse_requests(lines: DataFrame, offset_hours: int = L.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Requests of the complete log files: one row per well-formed, non-directive line."""
    return requests_of(classify_lines(drop_staging(lines), offset_hours))


def parse_rejects(lines: DataFrame, offset_hours: int = L.LOCAL_OFFSET_HOURS) -> DataFrame:
    """The quarantine: malformed lines of the complete log files, with a reason."""
    return rejects_of(classify_lines(drop_staging(lines), offset_hours))


def parse_strict(lines: DataFrame, offset_hours: int = L.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Requests, raising ``ValueError`` when any line is malformed (the log writer's own contract)."""
    classified = classify_lines(drop_staging(lines), offset_hours)
    bad = rejects_of(classified).limit(1).collect()
    if bad:
        r = bad[0]
        raise ValueError(f"malformed log line {r['file_name']}:{r['line_no']} ({r['reason']})")
    return requests_of(classified)


def log_directives(lines: DataFrame) -> DataFrame:
    """Directive lines ('#Name: value') of the complete files, split into directive and value.

    The directive is the text after '#' up to the first ':' (all of it without ':'); the value
    is what follows that ':' with leading spaces removed, NULL without ':'.
    """
    rest = F.expr("substring(line, 2)")
    colon = F.instr(rest, ":")
    directive = F.substring_index(rest, ":", 1)
    value = F.when(colon > 0, F.ltrim(rest.substr(colon + 1, F.length(rest))))
    return (
        drop_staging(lines)
        .where(F.col("line").startswith("#"))
        .select("file_name", "line_no", directive.alias("directive"), value.alias("value"))
    )


def page_resource_split(requests: DataFrame, suffix: str = L.PAGE_SUFFIX) -> DataFrame:
    """Mark each request as a page (url ends with the suffix, any case) or a resource."""
    return requests.withColumn("is_page", L.is_page(F.col("url"), suffix))


def log_file_audit(lines: DataFrame, offset_hours: int = L.LOCAL_OFFSET_HOURS) -> DataFrame:
    """One row per file, staging copies included: arrival, staging flag, line kinds, request time range."""
    c = classify_lines(lines, offset_hours)
    return c.groupBy("file_name").agg(
        F.max("file_time").alias("file_time"),
        F.max(L.staging_file(F.col("file_name"))).alias("staging"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == KIND_DIRECTIVE).alias("directives"),
        F.count_if(F.col("kind") == KIND_REQUEST).alias("requests"),
        F.count_if(F.col("kind") == KIND_REJECT).alias("rejects"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def response_times(lines: DataFrame) -> DataFrame:
    """How long page requests take: url, requests, total_ms, median_ms and p95_ms.

    The time is the last field of a whole line. Times are counted per url and value first, so that a
    popular page costs no more rows than it has different times; the percentiles are exact.
    """
    parts = L.fields(F.col("line"))
    taken = F.when((F.size(parts) >= L.ALL_FIELDS) & F.element_at(parts, -1).rlike(r"\A[0-9]{1,9}\z"), F.element_at(parts, -1)).cast("bigint")
    requests = classify_lines(drop_staging(lines)).where((F.col("kind") == KIND_REQUEST) & L.is_page(F.col("url")))
    times = requests.select("url", taken.alias("ms")).where("ms is not null").groupBy("url", "ms").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("url").orderBy("ms"))
    ranked = times.select("url", "ms", "n", upto.alias("upto"), F.sum("n").over(Window.partitionBy("url")).alias("requests"))
    reached = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("requests") * percent, F.col("ms")))
    return ranked.groupBy("url").agg(F.sum("n").alias("requests"), F.sum(F.col("ms") * F.col("n")).alias("total_ms"), reached(50).alias("median_ms"), reached(95).alias("p95_ms"))
