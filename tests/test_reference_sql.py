"""Jobs over the sample tables against independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from feedworks.plans import cdc, posts
from tests.helpers import assert_same_bag, duckdb_rows

CASES = [
    (cdc.cdc_current_state, cdc.CURRENT_STATE_SQL),
    (cdc.cdc_replicate, cdc.REPLICATED_TABLES_SQL),
    (cdc.cdc_state_as_of, cdc.STATE_AS_OF_SQL),
    (cdc.cdc_replicate_keep_deleted, cdc.STATE_WITHOUT_DELETES_SQL),
    (cdc.cdc_row_history, cdc.ROW_HISTORY_SQL),
    (cdc.cdc_change_counts, cdc.CHANGE_COUNTS_SQL),
    (cdc.cdc_log_sink, cdc.CHANGE_LOG_SQL),
    (cdc.cdc_table_view, cdc.TABLE_VIEW_SQL),
    (cdc.cdc_include_tables, cdc.INCLUDE_TABLES_SQL),
    (cdc.drop_tombstones, cdc.DROP_TOMBSTONES_SQL),
    (cdc.cdc_record_key, cdc.RECORD_KEY_SQL),
    (cdc.mutations_current_state, cdc.MUTATIONS_STATE_SQL),
    (cdc.cdc_change_events, cdc.CHANGE_EVENTS_SQL),
    (cdc.latest_by_key, cdc.REPLICA_LATEST_SQL),
    (cdc.replica_reconcile, cdc.RECONCILE_SQL),
    (cdc.replica_drift_summary, cdc.DRIFT_SUMMARY_SQL),
    (cdc.cdc_lost_changes, cdc.LOST_CHANGES_SQL),
    (cdc.topic_schema_registry, cdc.SCHEMA_REGISTRY_SQL),
    (posts.post_journey, posts.POST_JOURNEY_SQL),
    (posts.labelling_backlog, posts.LABELLING_BACKLOG_SQL),
    (posts.trending_hashtags, posts.TRENDING_HASHTAGS_SQL),
    (posts.label_language_agreement, posts.LANGUAGE_AGREEMENT_SQL),
    (posts.feed_liveness, posts.FEED_LIVENESS_SQL),
    (posts.tag_count, posts.TAG_COUNT_SQL),
    (posts.language_default, posts.LANGUAGE_DEFAULT_SQL),
    (posts.app_name, posts.APP_NAME_SQL),
    (posts.results_dedup, posts.RESULTS_DEDUP_SQL),
    (posts.parse_labels, posts.PARSED_LABELS_SQL),
    (posts.label_sentiment, posts.SENTIMENT_LABEL_SQL),
    (posts.label_language, posts.LANGUAGE_LABEL_SQL),
    (posts.label_sarcasm, posts.SARCASM_LABEL_SQL),
    (posts.label_category, posts.CATEGORY_LABEL_SQL),
    (posts.label_appropriateness, posts.APPROPRIATENESS_LABEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, small_dir, job, sql):
    assert_same_bag(job(spark, small_dir).collect(), duckdb_rows(small_dir, sql))
