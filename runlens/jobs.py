"""The named jobs of the library, by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from runlens.plans import (
    batches,
    capacity,
    catalog_jobs,
    duration_history,
    durations,
    incremental,
    lineage,
    log_reports,
    log_templates,
    models,
    poll_reports,
    resubmission,
    run_reports,
    submission_jobs,
    submissions,
    warehouse_jobs,
)

Job = Callable[[SparkSession, str], DataFrame]

_JOBS: tuple[Job, ...] = (
    batches.workflow_batch_verdicts,
    batches.workflow_daily_success_rate,
    batches.batch_missing_tasks,
    batches.slice_coverage_gaps,
    batches.run_retry_chains,
    batches.schedule_lateness,
    capacity.executor_count_usage,
    capacity.executor_loss_state,
    capacity.queue_contention,
    catalog_jobs.daily_orders_workflow,
    catalog_jobs.orders_per_nation,
    catalog_jobs.nation_table,
    catalog_jobs.first_orders,
    catalog_jobs.orders_per_segment,
    catalog_jobs.orders_partition_rewrite,
    catalog_jobs.error_events_per_user,
    catalog_jobs.document_word_count,
    catalog_jobs.events_in_slice,
    duration_history.duration_sketch_history,
    duration_history.time_to_finish_curves,
    duration_history.duration_shift_points,
    durations.run_durations,
    durations.application_daily_usage,
    durations.longest_runs_top_k,
    durations.approx_duration_quantiles,
    durations.duration_anomaly_flags,
    durations.duration_trend_fit,
    durations.queue_delay_stats,
    durations.consecutive_failure_streaks,
    durations.run_cost_by_workflow,
    incremental.runs_table_upsert,
    incremental.driver_log_incremental_ingest,
    incremental.job_option_history,
    incremental.log_event_records,
    lineage.sql_table_references,
    log_reports.driver_log_ingest,
    log_reports.corrupt_log_objects,
    log_reports.log_level_counts,
    log_reports.log_error_signatures,
    log_reports.log_word_count,
    log_reports.approx_top_error_signatures,
    log_reports.executor_log_volume,
    log_reports.executor_log_error_share,
    log_reports.executor_lost_runs,
    log_reports.log_retention_candidates,
    log_reports.log_location_listing,
    log_reports.failed_run_log_report,
    log_reports.failed_runs_without_logs,
    log_reports.failed_batch_log_report,
    log_reports.failed_runs_set_compare,
    log_templates.log_template_mining,
    models.failure_risk_model,
    models.log_failure_classifier,
    poll_reports.poll_interval_stats,
    poll_reports.poll_sessions,
    poll_reports.state_transition_counts,
    poll_reports.run_state_history,
    poll_reports.late_poll_report,
    poll_reports.poll_dedup,
    poll_reports.invalid_state_quarantine,
    poll_reports.limit_rows_ordered,
    poll_reports.concurrent_runs_peak,
    resubmission.task_resubmission_list,
    run_reports.resolve_runs,
    run_reports.run_status_table_job,
    run_reports.daily_status_counts,
    run_reports.status_rollup_by_app_day,
    run_reports.failure_rate_by_job_name,
    run_reports.application_run_ranking,
    run_reports.failed_run_sample,
    run_reports.runs_without_polls,
    run_reports.polls_without_runs,
    run_reports.stuck_runs,
    run_reports.terminal_state_conflicts,
    run_reports.state_at_time,
    run_reports.approx_distinct_runs_per_app_day,
    submission_jobs.sql_statement_job,
    submission_jobs.sql_script_job,
    submission_jobs.script_job_run,
    submission_jobs.preview_job_runs,
    submission_jobs.sample_rows_task,
    submission_jobs.table_write_modes,
    submission_jobs.scheduled_slice_job,
    submission_jobs.schedule_backfill,
    submissions.conf_settings_parse,
    submissions.conf_key_usage,
    submissions.executor_resource_summary,
    submissions.conf_drift_per_job,
    submissions.sql_fingerprint_counts,
    submissions.staged_name_collisions,
    submissions.staged_script_cleanup,
    submissions.staged_script_sql_mismatch,
    submissions.job_submission_validation,
    submissions.sql_quoting_damage,
    submissions.default_application_pick,
    warehouse_jobs.table_profile,
    warehouse_jobs.sales_mart,
    warehouse_jobs.exported_statements,
)


def all_jobs() -> dict[str, Job]:
    """Every job by name."""
    return {job.__name__: job for job in sorted(_JOBS, key=lambda job: job.__name__)}
