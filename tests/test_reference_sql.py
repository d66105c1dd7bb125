"""Every job with a reference SQL statement agrees with it on DuckDB, row for row."""

import pytest

from creditmart.plans import builds, reference_sql as sql, reports, restatement_jobs
from oracle import compare

PAIRS = {
    "bronze_ledger": (builds.bronze_ledger, sql.BRONZE_LEDGER_SQL),
    "bronze_clickstream": (builds.bronze_clickstream, sql.BRONZE_CLICKSTREAM_SQL),
    "bronze_attributes": (builds.bronze_attributes, sql.BRONZE_ATTRIBUTES_SQL),
    "bronze_financials": (builds.bronze_financials, sql.BRONZE_FINANCIALS_SQL),
    "ledger_csv_snapshot": (builds.ledger_csv_snapshot_job, sql.LEDGER_CSV_SNAPSHOT_SQL),
    "silver_loans": (builds.silver_loans, sql.SILVER_LOANS_SQL),
    "silver_loans_zero_filled": (builds.silver_loans_zero_filled, sql.SILVER_LOANS_ZERO_FILLED_SQL),
    "silver_clickstream": (builds.silver_clickstream, sql.SILVER_CLICKSTREAM_SQL),
    "silver_attributes": (builds.silver_attributes, sql.SILVER_ATTRIBUTES_SQL),
    "silver_financials": (builds.silver_financials, sql.SILVER_FINANCIALS_SQL),
    "label_store": (builds.label_store, sql.LABEL_STORE_SQL),
    "feature_store": (builds.feature_store, sql.FEATURE_STORE_SQL),
    "label_grid": (builds.label_grid, sql.LABEL_GRID_SQL),
    "label_backfill": (builds.label_backfill_job, sql.LABEL_BACKFILL_SQL),
    "feature_backfill": (builds.feature_backfill_job, sql.FEATURE_BACKFILL_SQL),
    "labelled_months": (reports.labelled_months, sql.LABELLED_MONTHS_SQL),
    "label_store_preview": (reports.label_store_preview, sql.LABEL_STORE_PREVIEW_SQL),
    "bad_rate_curve": (reports.bad_rate_curve, sql.BAD_RATE_CURVE_SQL),
    "final_installment_outcomes": (reports.final_installment_outcomes, sql.FINAL_INSTALLMENT_OUTCOMES_SQL),
    "loan_month_status": (reports.loan_month_status, sql.LOAN_MONTH_STATUS_SQL),
    "ever_bad_label": (reports.ever_bad_label, sql.EVER_BAD_LABEL_SQL),
    "vintage_bad_rate": (reports.vintage_bad_rate, sql.VINTAGE_BAD_RATE_SQL),
    "dpd_bucket_distribution": (reports.dpd_bucket_distribution, sql.DPD_BUCKET_DISTRIBUTION_SQL),
    "roll_rate_matrix": (reports.roll_rate_matrix, sql.ROLL_RATE_MATRIX_SQL),
    "portfolio_monthly_summary": (reports.portfolio_monthly_summary, sql.PORTFOLIO_MONTHLY_SUMMARY_SQL),
    "customer_exposure": (reports.customer_exposure, sql.CUSTOMER_EXPOSURE_SQL),
    "loan_lifetime_summary": (reports.loan_lifetime_summary, sql.LOAN_LIFETIME_SUMMARY_SQL),
    "cure_events": (reports.cure_events, sql.CURE_EVENTS_SQL),
    "top_exposures": (reports.top_exposures, sql.TOP_EXPOSURES_SQL),
    "arrears_reconciliation": (reports.arrears_reconciliation, sql.ARREARS_RECONCILIATION_SQL),
    "collection_rate": (reports.collection_rate, sql.COLLECTION_RATE_SQL),
    "new_and_ended_loans": (reports.new_and_ended_loans, sql.NEW_AND_ENDED_LOANS_SQL),
    "ledger_month_gaps": (reports.ledger_month_gaps, sql.LEDGER_MONTH_GAPS_SQL),
    "label_rate_by_month": (reports.label_rate_by_month, sql.LABEL_RATE_BY_MONTH_SQL),
    "restatement_merge": (restatement_jobs.restatement_merge, sql.RESTATEMENT_MERGE_SQL),
    "restated_label_refresh": (restatement_jobs.restated_label_refresh, sql.RESTATED_LABEL_REFRESH_SQL),
    "label_changes": (restatement_jobs.label_changes, sql.LABEL_CHANGES_SQL),
    "restatement_lag_profile": (restatement_jobs.restatement_lag_profile, sql.RESTATEMENT_LAG_PROFILE_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_matches_reference_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    job, statement = PAIRS[name]
    ok, message = compare(job(spark, tables_dir), statement, tables_dir)
    assert ok, message
