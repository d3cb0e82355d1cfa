"""Every job with a plain-SQL statement returns exactly the rows that DuckDB computes from it."""

from __future__ import annotations

import pytest

from logweave.plans import corpus, corpus_sql, kin, kin_sql, weblog, weblog_sql
from tests.conftest import assert_same_rows, data_root, duckdb_rows

LOG = ["weblog_lines"]
CASES = [
    (weblog.access_log_parse, weblog_sql.ACCESS_LOG_REQUESTS_SQL, LOG),
    (weblog.access_log_rejects, weblog_sql.ACCESS_LOG_REJECTS_SQL, LOG),
    (weblog.log_archive, weblog_sql.LOG_ARCHIVE_SQL, LOG),
    (weblog.log_directives, weblog_sql.LOG_DIRECTIVES_SQL, LOG),
    (weblog.log_file_audit, weblog_sql.LOG_FILE_AUDIT_SQL, LOG),
    (weblog.page_resource_split, weblog_sql.PAGE_RESOURCE_SPLIT_SQL, LOG),
    (weblog.distinct_client_pages, weblog_sql.DISTINCT_CLIENT_PAGES_SQL, LOG),
    (weblog.pages_per_client, weblog_sql.PAGES_PER_CLIENT_SQL, LOG),
    (weblog.total_distinct_pages, weblog_sql.TOTAL_DISTINCT_PAGES_SQL, LOG),
    (weblog.active_hours_per_client, weblog_sql.ACTIVE_HOURS_PER_CLIENT_SQL, LOG),
    (weblog.resource_flag_per_client, weblog_sql.RESOURCE_FLAG_PER_CLIENT_SQL, LOG),
    (weblog.feature_left_join, weblog_sql.FEATURE_LEFT_JOIN_SQL, LOG),
    (weblog.page_coverage, weblog_sql.PAGE_COVERAGE_SQL, LOG),
    (weblog.client_features, weblog_sql.CLIENT_FEATURES_SQL, LOG),
    (weblog.client_features_per_file, weblog_sql.CLIENT_FEATURES_PER_FILE_SQL, LOG),
    (weblog.client_request_summary, weblog_sql.CLIENT_REQUEST_SUMMARY_SQL, LOG),
    (weblog.page_popularity, weblog_sql.PAGE_POPULARITY_SQL, LOG),
    (weblog.hourly_page_activity, weblog_sql.HOURLY_PAGE_ACTIVITY_SQL, LOG),
    (weblog.resource_only_clients, weblog_sql.RESOURCE_ONLY_CLIENTS_SQL, LOG),
    (weblog.fact_key_conflicts, weblog_sql.FACT_KEY_CONFLICTS_SQL, LOG),
    (weblog.fact_store_current, weblog_sql.FACT_STORE_CURRENT_SQL, ["fact_store"]),
    (weblog.request_fact_rebuild, weblog_sql.REQUEST_FACT_REBUILD_SQL, LOG),
    (weblog.log_fact_merge, weblog_sql.LOG_FACT_MERGE_SQL, ["weblog_lines", "fact_store"]),
    (kin.kin_table_load, kin_sql.KIN_EDGES_SQL, ["kin_lines"]),
    (kin.selfjoin_text_export, kin_sql.TWO_HOP_PATHS_SQL, ["kin_lines"]),
    (kin.kin_keyed_load, kin_sql.KIN_KEYED_EDGES_SQL, ["kin_lines"]),
    (kin.selfjoin_keyed_store, kin_sql.KIN_KEYED_PAIRS_SQL, ["kin_lines"]),
    (kin.two_hop_path_counts, kin_sql.TWO_HOP_PATH_COUNTS_SQL, ["kin_lines"]),
    (kin.grandchildren_per_ancestor, kin_sql.GRANDCHILDREN_PER_ANCESTOR_SQL, ["kin_lines"]),
    (kin.children_per_parent, kin_sql.CHILDREN_PER_PARENT_SQL, ["kin_lines"]),
    (kin.kin_key_collisions, kin_sql.KIN_KEY_COLLISIONS_SQL, ["kin_lines"]),
    (corpus.tokenize_whitespace, corpus_sql.TOKENIZE_WHITESPACE_SQL, ["corpus_lines"]),
    (corpus.tokenize_single_space, corpus_sql.TOKENIZE_SINGLE_SPACE_SQL, ["corpus_lines"]),
    (corpus.word_count_sorted_export, corpus_sql.WHITESPACE_WORD_COUNT_SQL, ["corpus_lines"]),
    (corpus.word_count_stamped_export, corpus_sql.SINGLE_SPACE_WORD_COUNT_SQL, ["corpus_lines"]),
    (corpus.word_count_per_file, corpus_sql.WORD_COUNT_PER_FILE_SQL, ["corpus_lines"]),
    (corpus.word_count, corpus_sql.WHITESPACE_WORD_COUNT_SQL, ["corpus_lines"]),
    (weblog.log_drop_directives, weblog_sql.LOG_DROP_DIRECTIVES_SQL, LOG),
    (weblog.log_local_time, weblog_sql.LOG_LOCAL_TIME_SQL, LOG),
    (weblog.composite_row_key, weblog_sql.COMPOSITE_ROW_KEY_SQL, LOG),
    (weblog.fact_upsert, weblog_sql.FACT_UPSERT_SQL, ["weblog_lines", "fact_store"]),
    (kin.kin_edges, kin_sql.KIN_EDGES_SQL, ["kin_lines"]),
    (kin.two_hop_paths, kin_sql.TWO_HOP_PATHS_SQL, ["kin_lines"]),
    (kin.keyed_edges_scan, kin_sql.KEYED_EDGES_SCAN_SQL, ["kin_lines"]),
    (weblog.client_sessions, weblog_sql.CLIENT_SESSIONS_SQL, LOG),
    (weblog.client_peak_minute, weblog_sql.CLIENT_PEAK_MINUTE_SQL, LOG),
    (corpus.file_keywords, corpus_sql.FILE_KEYWORDS_SQL, ["corpus_lines"]),
    (weblog.status_mix_per_client, weblog_sql.STATUS_MIX_PER_CLIENT_SQL, LOG),
    (weblog.page_transitions, weblog_sql.PAGE_TRANSITIONS_SQL, LOG),
    (weblog.redelivered_files, weblog_sql.REDELIVERED_FILES_SQL, LOG),
    (weblog.page_response_times, weblog_sql.PAGE_RESPONSE_TIMES_SQL, LOG),
    (weblog.request_prefix_scan, weblog_sql.REQUEST_PREFIX_SCAN_SQL, ["weblog_lines", "fact_store"]),
    (kin.kin_families, kin_sql.KIN_FAMILIES_SQL, ["kin_lines"]),
    (corpus.word_collocations, corpus_sql.WORD_COLLOCATIONS_SQL, ["corpus_lines"]),
]


# sf0.01, and the small copy of the tables with nulls, repeated rows and repeated keys.
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, tables, folder):
    d = f"{data_root()}/{folder}"
    assert_same_rows(job(spark, d), duckdb_rows(d, sql, tables))
