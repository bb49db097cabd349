"""Laws that the jobs' results must satisfy, checked on the odd-rows tables."""

from __future__ import annotations

from collections import Counter, defaultdict

from compare import rows_of_spark
from pyspark.sql import functions as F

import taxlot.jobs as jobs
from taxlot.sources.tables import read_table


def test_rejected_plus_clean_rows_equal_the_input(spark, odd):
    total = read_table(spark, odd, "roll_rows").count()
    assert jobs.quarantine_roll_rows(spark, odd).count() + jobs.ingest_assessor_roll(spark, odd).count() == total


def test_pieces_add_up(spark, odd):
    report = jobs.ledger_quality_report(spark, odd).collect()
    assert sum(r["pieces"] for r in report) == jobs.cut_ledger_records(spark, odd).count()
    routed = jobs.ingest_treasurer_ledger(spark, odd).count()
    typed = sum(getattr(jobs, f"decode_ledger_{t}")(spark, odd).count() for t in ("2m", "2s", "2p"))
    assert routed == typed


def test_run_summary_outcomes_add_up(spark, odd):
    for r in jobs.fetch_run_summary(spark, odd).collect():
        assert r["with_amount"] + r["with_error"] + r["without_amount"] == r["responses"]


def test_backfill_never_changes_rows_with_an_amount(spark, odd):
    before = jobs.consolidate_tax_amounts(spark, odd).where(F.col("tax_2023").isNotNull())
    after = jobs.backfill_tax_amounts(spark, odd)
    kept = rows_of_spark(after.where(F.col("tax_2023").isNotNull()))
    assert not (rows_of_spark(before) - kept)


def test_reverify_keeps_agreeing_rows_and_never_adds_disputes(spark, odd):
    first = jobs.reconcile_ledger_taxes(spark, odd)
    final = jobs.reverify_discrepancies(spark, odd)
    assert final.count() == first.count()
    agreeing = rows_of_spark(first.where(F.col("treasurer_verified") == "Y"))
    again = rows_of_spark(final.where(F.col("treasurer_verified_first") == "Y").drop("treasurer_verified_first"))
    assert agreeing == again
    for r in jobs.discrepancy_rate_by_zip(spark, odd).collect():
        assert r["flagged_final"] <= r["flagged_first"]


def test_tract_assignment_keeps_every_row(spark, odd):
    categorized = jobs.categorize_parcels(spark, odd)
    for name in ("assign_census_tracts", "assign_tracts_by_distinct_tract"):
        final = getattr(jobs, name)(spark, odd)
        assert rows_of_spark(final.drop("TRACTCE")) == rows_of_spark(categorized)


def test_city_shares_sum_to_one(spark, odd):
    sums = defaultdict(float)
    for r in jobs.category_tax_share_by_city(spark, odd).collect():
        if r["share"] is not None:
            sums[r["city"]] += r["share"]
    assert sums and all(abs(v - 1.0) < 1e-9 for v in sums.values())


def test_current_amount_ignores_row_order_and_copies(spark, odd):
    from taxlot.plans import fetch_log

    pages = read_table(spark, odd, "fetched_pages")
    shuffled = pages.unionByName(pages.sample(fraction=0.3, seed=3)).orderBy(F.rand(5))
    a = fetch_log.current_amounts(fetch_log.page_outcomes(pages))
    b = fetch_log.current_amounts(fetch_log.page_outcomes(shuffled))
    assert rows_of_spark(a) == rows_of_spark(b)


def test_every_coverage_row_has_a_source(spark, odd):
    rows = jobs.parcel_source_coverage(spark, odd).collect()
    assert all(r["in_roll"] or r["in_ledger"] or r["in_map"] or r["in_crosswalk"] for r in rows)
    assert Counter(r["parcel_no"] for r in rows).most_common(1)[0][1] == 1


def test_current_amount_table_is_upserted_in_place(spark, odd):
    first = rows_of_spark(jobs.current_amount_per_parcel(spark, odd))
    again = jobs.current_amount_per_parcel(spark, odd)
    assert rows_of_spark(again) == first
    assert again.count() == again.select("parcel_no").distinct().count()
