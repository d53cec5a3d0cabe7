"""Landing-line and typed-record queries against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from recordflow.plans import landing, landing_sql, typed, typed_sql
from tests.conftest import duck_rows, rows_of

CASES = [
    (landing.dedup_lines_last, landing_sql.DEDUP_LINES_LAST_SQL),
    (landing.dedup_lines_latest, landing_sql.DEDUP_LINES_LATEST_SQL),
    (landing.dedup_lines_latest_sequence_file, landing_sql.DEDUP_LINES_LATEST_SEQUENCE_FILE_SQL),
    (landing.text_to_parquet, landing_sql.TEXT_TO_PARQUET_SQL),
    (landing.map_only_keyed_lines, landing_sql.MAP_ONLY_KEYED_LINES_SQL),
    (landing.compressed_dedup_outputs, landing_sql.DEDUP_LINES_LAST_SQL),
    (landing.multi_format_export, landing_sql.MULTI_FORMAT_EXPORT_SQL),
    (landing.shard_by_key, landing_sql.SHARD_BY_KEY_SQL),
    (landing.shard_balance_report, landing_sql.SHARD_BALANCE_REPORT_SQL),
    (landing.key_lines, landing_sql.KEY_LINES_SQL),
    (landing.line_versions, landing_sql.LINE_VERSIONS_SQL),
    (landing.version_format_audit, landing_sql.VERSION_FORMAT_AUDIT_SQL),
    (landing.dedup_latest_parsed_time, landing_sql.DEDUP_LATEST_PARSED_TIME_SQL),
    (landing.snapshot_as_of, landing_sql.SNAPSHOT_AS_OF_SQL),
    (landing.key_version_history, landing_sql.KEY_VERSION_HISTORY_SQL),
    (landing.record_history_to_parquet, landing_sql.RECORD_HISTORY_TO_PARQUET_SQL),
    (landing.late_version_rows, landing_sql.LATE_VERSION_ROWS_SQL),
    (landing.last_latest_disagreement, landing_sql.LAST_LATEST_DISAGREEMENT_SQL),
    (landing.version_tie_keys, landing_sql.VERSION_TIE_KEYS_SQL),
    (landing.daily_change_set, landing_sql.DAILY_CHANGE_SET_SQL),
    (landing.duplicate_key_report, landing_sql.DUPLICATE_KEY_REPORT_SQL),
    (landing.exact_duplicate_lines, landing_sql.EXACT_DUPLICATE_LINES_SQL),
    (landing.dedup_yield_by_file, landing_sql.DEDUP_YIELD_BY_FILE_SQL),
    (landing.top_keys_by_lines, landing_sql.TOP_KEYS_BY_LINES_SQL),
    (landing.key_variant_collisions, landing_sql.KEY_VARIANT_COLLISIONS_SQL),
    (landing.normalized_content_duplicates, landing_sql.NORMALIZED_CONTENT_DUPLICATES_SQL),
    (landing.dedup_lines_sharded, landing_sql.DEDUP_LINES_SHARDED_SQL),
    (typed.records_to_sequence_file, typed_sql.RECORDS_TO_SEQUENCE_FILE_SQL),
    (typed.parse_typed_records, typed_sql.PARSE_TYPED_RECORDS_SQL),
    (typed.typed_record_rejects, typed_sql.TYPED_RECORD_REJECTS_SQL),
    (typed.typed_reject_summary, typed_sql.TYPED_REJECT_SUMMARY_SQL),
    (typed.typed_id_spelling_collisions, typed_sql.TYPED_ID_SPELLING_COLLISIONS_SQL),
    (typed.typed_records_to_parquet, typed_sql.TYPED_RECORDS_TO_PARQUET_SQL),
    (landing.latest_lines_to_parquet, landing_sql.LATEST_LINES_TO_PARQUET_SQL),
    (typed.record_job_line_report, typed_sql.RECORD_JOB_LINE_REPORT_SQL),
    (typed.latest_records_to_sequence_file, typed_sql.LATEST_RECORDS_TO_SEQUENCE_FILE_SQL),
    (typed.typed_records_latest_by_run, typed_sql.TYPED_RECORDS_LATEST_BY_RUN_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, data_dir, tables, fn, sql):
    folder = str(data_dir / tables)
    got = rows_of(fn(spark, folder))
    want = duck_rows(folder, sql)
    assert len(got) == len(want)
    assert got == want
