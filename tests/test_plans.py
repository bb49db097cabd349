"""Physical plans: no cross products, no Python in the batch jobs, pruning where it matters."""

from __future__ import annotations

import pytest

import taxlot.jobs as jobs
from taxlot.plans import fetch_log

BATCH_JOBS = [
    "ingest_assessor_roll", "duplicate_roll_rows", "conflicting_roll_records", "owner_holdings",
    "top_owners_by_parcels", "zip_work_plan", "classify_major_use_codes", "use_code_refresh_report",
    "cut_ledger_records", "ledger_quality_report", "levy_totals_by_area_code", "ledger_levy_rate_check",
    "ledger_net_tax_by_key", "assessed_value_mismatch", "parcel_source_coverage", "extract_page_amounts",
    "fetch_run_summary", "reconcile_ledger_taxes", "reverify_discrepancies", "categorize_parcels",
    "assign_census_tracts", "tax_per_acre_by_city", "top_parcels_by_tax_per_acre", "category_tax_share_by_city",
    "approx_tax_per_acre_quantiles", "audit_sample_by_zip", "impute_missing_tax",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plans_stay_in_the_jvm_without_cross_products(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert bad not in plan, f"{name}: {bad}"


def test_lookups_read_only_their_run(spark, data_root):
    outcomes = jobs.pipeline(spark, f"{data_root}/sf0.001").page_outcomes()
    plan = fetch_log.latest_responses(outcomes, "backfill")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run" in plan and "(run" in plan and "= backfill)" in plan


def test_roll_filters_reach_the_scan(spark, data_root):
    df = jobs.ingest_assessor_roll(spark, f"{data_root}/sf0.001").where("situs_zip = '85001'")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(situs_zip), EqualTo(situs_zip,85001)]" in plan


def test_each_record_type_reads_only_its_folder(spark, data_root):
    plan = _plan(jobs.pipeline(spark, f"{data_root}/sf0.001").ledger_records("2S"))
    assert "PartitionFilters: [isnotnull(layout" in plan and "= 2S)" in plan
