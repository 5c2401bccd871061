"""Expected output schema of each query. Downstream consumers depend on the column names, order and types."""

TABLE_KEY_DDL = "schema_name string, table_name string"
SNAPSHOT_KEY_DDL = f"snap_date date, {TABLE_KEY_DDL}"

RESULT_SCHEMAS = {
    "append_replay_drift": f"{SNAPSHOT_KEY_DDL}, n_rows bigint, n_held bigint, n_surplus bigint, n_lacking bigint",
    "approx_delta_size": f"{SNAPSHOT_KEY_DDL}, est_distinct bigint, est_new bigint, est_removed bigint",
    "approx_filtered_delta": "line string, copies bigint",
    "changed_line_pairing": "new_line string, old_line string, field_no int, n_candidates bigint",
    "closed_account_erasure": f"{SNAPSHOT_KEY_DDL}, n_erased bigint, n_kept bigint, n_delta_erased bigint, marker bigint",
    "column_change_counts": f"{TABLE_KEY_DDL}, column_name string, n_compared bigint, n_changed bigint, n_sole_change bigint",
    "column_type_inference": (
        f"{TABLE_KEY_DDL}, column_name string, inferred_type string, n_values bigint, n_empty bigint, n_misfits bigint"
    ),
    "daily_batch_publish": (
        "table_label string, status string, n_new_rows bigint, n_new_keys bigint, header_line string"
    ),
    "daily_batch_restart": f"{TABLE_KEY_DDL}, line string, attempt int",
    "daily_runs_dump_reuse": f"{SNAPSHOT_KEY_DDL}, status string, n_dump_rows bigint, n_new_rows bigint, n_new_keys bigint",
    "delta_load_order": "ticket_id bigint, in_delta boolean, root_id bigint, load_level int",
    "delta_orphan_references": f"{SNAPSHOT_KEY_DDL}, account_id string, n_rows bigint, next_seen date",
    "delta_rows": "line string",
    "delta_typed_load": (
        "line string, reject_reason string, entry_id bigint, account_id bigint, amount decimal(12,2), "
        "currency string, state string, booked_on date, memo string"
    ),
    "dump_retention_plan": f"{SNAPSHOT_KEY_DDL}, n_bytes bigint, decision string",
    "gap_catch_up_delta": f"{SNAPSHOT_KEY_DDL}, base_date date, line string",
    "hash_diff_errors": f"{SNAPSHOT_KEY_DDL}, line string, old_hash bigint, error_kind string, copies bigint",
    "hashed_dump_create": "snap_id string, line string, fp string",
    "hashed_dump_diff": f"{SNAPSHOT_KEY_DDL}, line string, n_new_keys bigint",
    "header_aware_delta": f"{SNAPSHOT_KEY_DDL}, line string",
    "header_change_impact": (
        f"{SNAPSHOT_KEY_DDL}, prev_date date, added string, dropped string, reordered boolean, n_rows bigint, "
        "n_new_rows bigint"
    ),
    "keyed_change_feed": f"{SNAPSHOT_KEY_DDL}, record_key string, change_kind string, old_line string, new_line string",
    "late_files_rerun": f"{SNAPSHOT_KEY_DDL}, line string, first_copies bigint, final_copies bigint",
    "ledger_totals_refresh": (
        "account_id string, currency string, n_added bigint, n_removed bigint, total_change decimal(28,2), "
        "n_entries bigint, total decimal(28,2)"
    ),
    "legacy_dump_migration": f"{SNAPSHOT_KEY_DDL}, fp string, copies bigint",
    "legacy_dump_scan": f"{SNAPSHOT_KEY_DDL}, line string, old_hash bigint",
    "legacy_to_current_cutover": f"{TABLE_KEY_DDL}, kind string, line string",
    "line_change_model": f"{TABLE_KEY_DDL}, line string, gone boolean, score double",
    "line_history_archive": f"{TABLE_KEY_DDL}, line string, valid_from date, valid_to date, copies bigint",
    "mirror_checksum_drilldown": f"{TABLE_KEY_DDL}, fp_prefix string, n_mirror bigint, n_backup bigint",
    "mirror_sync_merge": f"{TABLE_KEY_DDL}, record_key string, outcome string, line string",
    "mirror_upsert": f"{TABLE_KEY_DDL}, record_key string, line string, n_applied bigint, applied_date date",
    "most_repeated_lines": f"{SNAPSHOT_KEY_DDL}, place int, line string, copies bigint, row_share double",
    "moved_lines": (
        "snap_date date, line string, from_schema string, from_table string, to_schema string, to_table string"
    ),
    "new_fingerprints": "fp string",
    "partner_feed_publish": (
        f"sink string, folder_kind string, {SNAPSHOT_KEY_DDL}, base_date date, n_rows bigint, n_bytes bigint, "
        "marker bigint, header_line string"
    ),
    "publish_order_audit": "folder string, marker_at timestamp_ntz, n_after_marker bigint, verdict string",
    "raw_files_delta_publish": f"{TABLE_KEY_DDL}, status string, n_damaged bigint, n_new_rows bigint, n_new_keys bigint",
    "receiver_folder_replay": f"{TABLE_KEY_DDL}, line string, added_date date, as_of date, blocked_date date",
    "record_version_history": (
        f"{TABLE_KEY_DDL}, record_key string, version_no int, line string, valid_from date, valid_to date, ended_by string"
    ),
    "rekeyed_record_lineage": f"{SNAPSHOT_KEY_DDL}, new_key string, old_key string, root_key string, n_links int",
    "removed_lines_publish": "line string",
    "requested_runs": (
        "request_id bigint, prev_id string, curr_id string, status string, n_new_rows bigint, n_new_keys bigint"
    ),
    "rolling_delta_backfill": f"{SNAPSHOT_KEY_DDL}, line string",
    "routed_runs_publish": "folder string, request_id bigint, n_rows bigint, marker bigint, header_line string",
    "run_duration_model": f"{SNAPSHOT_KEY_DDL}, seconds double, predicted_seconds double",
    "run_locations": (
        "request_id bigint, prev_path string, curr_path string, prev_dump_path string, curr_dump_path string, "
        "delta_path string, dup_path string, delta_bucket string, delta_prefix string"
    ),
    "signed_line_changes": f"{SNAPSHOT_KEY_DDL}, line string, change_kind string, prev_copies bigint, curr_copies bigint",
    "similar_snapshots": f"{SNAPSHOT_KEY_DDL}, base_date date, base_schema string, base_table string, similarity double",
    "sink_parity_audit": f"{SNAPSHOT_KEY_DDL}, n_only_primary bigint, n_only_duplicate bigint, verdict string",
    "snapshot_catalog": (
        f"bucket string, kind string, {SNAPSHOT_KEY_DDL}, n_files bigint, n_bytes bigint, has_header boolean, "
        "has_marker boolean"
    ),
    "snapshot_checksums": f"{SNAPSHOT_KEY_DDL}, n_rows bigint, checksum string, same_count boolean, unchanged boolean",
    "snapshot_churn": (
        f"{SNAPSHOT_KEY_DDL}, n_rows bigint, n_prev_rows bigint, n_new_rows bigint, n_removed_rows bigint, n_bytes bigint, "
        "n_new_bytes bigint, delta_share double"
    ),
    "snapshot_file_scan": f"{SNAPSHOT_KEY_DDL}, file_name string, line string",
    "snapshot_pairs": f"{TABLE_KEY_DDL}, curr_id string, prev_id string, latest_earlier_id string, status string",
    "snapshot_restore": f"{TABLE_KEY_DDL}, restored_date date, line string",
    "snapshot_validation": (
        f"{SNAPSHOT_KEY_DDL}, n_rows bigint, n_repeats bigint, n_malformed bigint, n_key_clashes bigint, verdict string"
    ),
    "stale_dump_audit": f"{SNAPSHOT_KEY_DDL}, n_invalid bigint, n_missing bigint, n_extra bigint, verdict string",
    "stream_daily_deltas": f"{SNAPSHOT_KEY_DDL}, line string, copies bigint",
    "stream_first_seen_lines": f"{TABLE_KEY_DDL}, line string, seen_date date",
    "stream_mirror_upsert": f"{TABLE_KEY_DDL}, record_key string, line string, last_seen date",
    "stream_run_triggers": f"{TABLE_KEY_DDL}, curr_id string, prev_id string, ready_at timestamp_ntz",
    "stream_table_delta": "file_name string, line string",
    "stream_upload_volume": (
        "schema_name string, hour_start timestamp_ntz, n_uploads bigint, n_bytes bigint, n_late bigint"
    ),
    "table_delta_dual_publish": "folder string, kind string, line string",
    "table_delta_publish": "kind string, line string",
    "table_growth_forecast": f"{TABLE_KEY_DDL}, n_days bigint, bytes_per_day double, forecast_date date, forecast_bytes double",
    "typed_row_fingerprint": "ticket_id bigint, snap_date date, fp string, n_equal bigint",
    "typed_snapshot_delta": (
        "ticket_id bigint, snap_date date, parent_id bigint, ticket_state string, subject string, "
        "body_text string, refund decimal(12,2), tags array<string>, contact struct<email:string,town:string>, "
        "changed_at timestamp_ntz"
    ),
    "typed_table_unload": "snap_id string, line string",
    "weekly_delta_compaction": (
        f"{TABLE_KEY_DDL}, week_start date, line string, first_date date, n_deltas bigint, final_copies bigint"
    ),
}
