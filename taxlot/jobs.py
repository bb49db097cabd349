"""One function per job, each taking ``(spark, data_dir)`` and returning a DataFrame.

``data_dir`` is a folder holding the raw tables (``roll_rows.parquet``,
``ledger_lines.parquet``, ...). Pipeline stages that a job needs are
materialised once per input folder and Spark application under the shared
checkpoint folder and reused by later jobs; jobs whose point is a run of
their own (collection with finished ZIPs, the full run, streams) write to a
fresh folder.
"""

from __future__ import annotations

import logging
import random

from pyspark.sql import DataFrame, SparkSession

from taxlot.operators.lookup import in_steps
from taxlot.plans import area_tax, categorize, coverage, fetch_log, homes, ledger, map_release, reconcile, reports, roll, tax_site
from taxlot.plans.pipeline import ParcelTaxRun
from taxlot.sources import tables
from taxlot.sources.files import scan_csv
from taxlot.sources.published import publish, published
from taxlot.sources.upsert import read_newest
from taxlot.workspace import dataset_folder, finish_run, fresh_folder, unfinished_run

log = logging.getLogger(__name__)


def pipeline(spark: SparkSession, data_dir: str) -> ParcelTaxRun:
    """The shared pipeline run over ``data_dir`` for this application."""
    return ParcelTaxRun(spark, data_dir, dataset_folder(spark, data_dir))


# -- assessor roll ------------------------------------------------------------
def ingest_assessor_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean roll: parcel records with normalised keys and codes (the full 82 columns are written)."""
    return roll.clean_roll_view(pipeline(spark, data_dir).clean_roll())


def quarantine_roll_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll rows the ingest rejects, with the reason, written as their own table."""
    run = pipeline(spark, data_dir)
    return run.stage("quarantined_roll_rows", lambda: roll.quarantine(run.raw(tables.ROLL_ROWS)))


def duplicate_roll_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll records delivered more than once, within or across shards."""
    return roll.duplicate_records(tables.read_table(spark, data_dir, tables.ROLL_ROWS))


def conflicting_roll_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels that the clean roll lists with differing contents."""
    return roll.conflicting_records(pipeline(spark, data_dir).clean_roll())


def owner_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels and acreage per owner, case and spacing ignored."""
    return roll.owner_holdings(pipeline(spark, data_dir).clean_roll())


def top_owners_by_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred owners holding the most parcels."""
    return roll.top_owners(roll.owner_holdings(pipeline(spark, data_dir).clean_roll()), 100)


def approx_distinct_owners_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct owners per situs ZIP."""
    return roll.approx_distinct_owners(pipeline(spark, data_dir).clean_roll())


def invalid_zip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Situs ZIPs unknown to the postal list, with the rows each loses."""
    run = pipeline(spark, data_dir)
    return roll.invalid_zips(run.clean_roll(), run.raw(tables.ZIP_CODES))


def zip_city_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll cities that disagree with the postal list's city for the same ZIP."""
    run = pipeline(spark, data_dir)
    return roll.zip_city_mismatch(run.clean_roll(), run.raw(tables.ZIP_CODES))


def zip_work_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels per ZIP, largest first, and whether each ZIP is already collected."""
    run = pipeline(spark, data_dir)
    return roll.zip_work_plan(run.clean_roll(), run.raw(tables.FINISHED_ZIPS))


def classify_major_use_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct use code with its major land-use category."""
    return roll.classify_use_codes(pipeline(spark, data_dir).clean_roll())


def classify_minor_use_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct use code with its detailed land-use label."""
    return roll.classify_minor_codes(pipeline(spark, data_dir).clean_roll())


def use_code_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels whose use code the parcel map updates, with old and new major categories."""
    run = pipeline(spark, data_dir)
    return roll.use_code_refresh(run.clean_roll(), run.parcel_attributes())


# -- treasurer ledger ---------------------------------------------------------
def cut_ledger_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines cut into 550-character records with their type tags."""
    return ledger.cut_records(tables.read_table(spark, data_dir, tables.LEDGER_LINES))


def decode_ledger_2m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed main-bill records."""
    return pipeline(spark, data_dir).ledger_table("2M")


def decode_ledger_2s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed special-district records."""
    return pipeline(spark, data_dir).ledger_table("2S")


def decode_ledger_2p(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed personal-property records."""
    return pipeline(spark, data_dir).ledger_table("2P")


def ingest_treasurer_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cut records, write the three typed tables and return the routed records."""
    run = pipeline(spark, data_dir)
    for tag in ledger.RECORD_TYPES:
        run.ledger_table(tag)
    return ledger.routed_records(run.ledger_records())


def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger pieces per type tag, blank pieces and records with unreadable amounts."""
    return ledger.quality_report(pipeline(spark, data_dir).ledger_records())


def levy_totals_by_area_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levies and state aid billed per tax area."""
    return ledger.levy_totals_by_area(pipeline(spark, data_dir).ledger_table("2M"))


def effective_rate_by_area_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective levy rate per 100 of net assessed value per tax area."""
    return ledger.effective_rate_by_area(pipeline(spark, data_dir).ledger_table("2M"))


def ledger_levy_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-bill levies that disagree with value x rate."""
    return ledger.levy_rate_check(pipeline(spark, data_dir).ledger_table("2M"))


def ledger_net_tax_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net treasurer tax per ledger parcel key."""
    run = pipeline(spark, data_dir)
    return reconcile.net_tax_by_key(run.ledger_table("2M"), run.ledger_table("2S"))


def assessed_value_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels whose roll assessed value differs from the main bill's net assessed value."""
    run = pipeline(spark, data_dir)
    return ledger.assessed_value_mismatch(run.clean_roll(), run.ledger_table("2M"))


def parcel_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every parcel key, which sources know it."""
    from taxlot.plans.coverage import source_coverage

    run = pipeline(spark, data_dir)
    return source_coverage(
        run.clean_roll(), run.ledger_table("2M"), run.raw(tables.PARCEL_SHAPES), run.raw(tables.TRACT_CROSSWALK)
    )


# -- lookup log ---------------------------------------------------------------
def extract_page_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The billed amount of every logged response, or why there is none."""
    return fetch_log.page_amounts(tables.read_table(spark, data_dir, tables.FETCHED_PAGES))


def current_amount_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current amount per parcel across all runs, upserted into the current-amount table."""
    from taxlot.sources.upsert import changed_rows, upsert_by_key

    from taxlot.plans.pipeline import stage_lock

    run = pipeline(spark, data_dir)
    table = run.path("current_amounts")
    with stage_lock(table):
        changes = changed_rows(spark, fetch_log.current_amounts(run.page_outcomes()), table, "parcel_no")
        return upsert_by_key(spark, changes, table, "parcel_no")


def tax_amount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each parcel's billed amount changed from one lookup to the next, with each amount's time span."""
    return fetch_log.amount_history(pipeline(spark, data_dir).page_outcomes())


def fetch_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily outcome counts of each lookup run."""
    return fetch_log.run_summary(pipeline(spark, data_dir).page_outcomes())


def backfill_until_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-by-round retries until each parcel has an amount or runs out of responses."""
    run = pipeline(spark, data_dir)
    return fetch_log.settle_by_rounds(
        run.clean_roll().select("parcel_no"), run.page_outcomes(), fresh_folder(spark, "settle_rounds")
    )


# -- tax site -----------------------------------------------------------------
def lookup_tax_pages_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct parcel's page looked up once on the tax site; a stopped run goes on where it was."""
    run = pipeline(spark, data_dir)
    out = unfinished_run(spark, "site_lookup", data_dir)
    keys = run.clean_roll().select("parcel_no").where("parcel_no IS NOT NULL")
    answers = in_steps(tax_site.replay, out)(tax_site.with_recorded_answers(keys, run.raw(tables.RECORDED_PAGES)))
    finish_run(spark, out)
    return answers


def refresh_amounts_from_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parcel's stored amount brought up to date with the tax site, published for the next refresh."""
    run = pipeline(spark, data_dir)
    table = run.path("refreshed_amounts")
    publish(tax_site.refresh(fetch_log.current_amounts(run.page_outcomes()), lookup_tax_pages_live(spark, data_dir)), table)
    return published(spark, table)


# -- parcel map release ---------------------------------------------------------
def ingest_map_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use code, city and ZIP of every feature of the map's next release; broken files are reported."""
    run = pipeline(spark, data_dir)
    files = run.raw(tables.MAP_RELEASE_FILES)
    broken = run.stage("map_release_broken_files", lambda: map_release.broken_files(files))
    for r in broken.toLocalIterator():
        log.warning("%s is left out: %s", r["file_name"], r["fault"])
    return run.stage("map_release", lambda: map_release.release_attributes(files))


def map_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels that the map's next release adds, removes or gives another use code, city or ZIP."""
    return map_release.release_changes(pipeline(spark, data_dir).parcel_attributes(), ingest_map_release(spark, data_dir))


# -- tax areas ------------------------------------------------------------------
def check_amounts_by_area_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected amounts against assessed value times the tax area's effective rate."""
    run = pipeline(spark, data_dir)
    rates = ledger.effective_rate_by_area(run.ledger_table("2M"))
    return area_tax.check_by_area_rate(run.clean_roll(), run.backfilled(), rates)


def shift_levies_to_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each taxed parcel would pay if its tax area raised the same total from land value alone."""
    run = pipeline(spark, data_dir)
    return area_tax.shift_to_land(run.categorized(), run.clean_roll())


def tax_recipients_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which public bodies the tax billed in each census tract goes to, and in what shares."""
    run = pipeline(spark, data_dir)
    return area_tax.recipients_by_tract(run.ledger_table("2M"), run.ledger_table("2S"), clean_tract_crosswalk(spark, data_dir))


def home_tax_rate_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether cheap homes pay a higher share of their value in tax than dear ones in the same tax area."""
    run = pipeline(spark, data_dir)
    return homes.tax_rate_by_value(run.categorized(), run.clean_roll())


def comparable_land_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each home's land value beside the five homes nearest in lot size, as evidence for an appeal."""
    return homes.comparable_homes(pipeline(spark, data_dir).clean_roll(), clean_tract_crosswalk(spark, data_dir))


def account_for_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every parcel of the raw roll, and which stage lost it."""
    run = pipeline(spark, data_dir)
    return coverage.account_for_parcels(run.raw(tables.ROLL_ROWS), run.raw(tables.ZIP_CODES), run.final())


# -- pipeline stages ----------------------------------------------------------
def ingest_parcel_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parcel map's attributes per feature, written as the attribute table."""
    return pipeline(spark, data_dir).parcel_attributes()


def collect_tax_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect amounts for every ZIP not already finished, one folder per ZIP."""
    out = unfinished_run(spark, "collect", data_dir)
    run = ParcelTaxRun(spark, data_dir, out)
    rows = run.collect(already_finished=roll.finished_zip_values(run.raw(tables.FINISHED_ZIPS)))
    finish_run(spark, out)
    return rows


def consolidate_tax_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ZIP folders merged into one table with tax per acre."""
    return pipeline(spark, data_dir).consolidated()


def backfill_tax_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels without a usable amount looked up once more and merged back."""
    return pipeline(spark, data_dir).backfilled()


def reconcile_ledger_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts compared with the net ledger tax, flagged when off by more than 10%."""
    return pipeline(spark, data_dir).reconciled()


def reconcile_by_full_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation keyed by parcel key plus split letter."""
    return pipeline(spark, data_dir).reconciled(split=True)


def reconcile_missing_as_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation where missing ledger totals count as zero."""
    return pipeline(spark, data_dir).reconciled(missing_as_zero=True)


def split_key_reconcile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels whose net ledger tax or flag changes when ledger keys include the split letter."""
    run = pipeline(spark, data_dir)
    return reconcile.split_key_changes(run.backfilled(), run.ledger_table("2M"), run.ledger_table("2S"))


def reverify_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disputed amounts looked up again, overlaid and flagged again."""
    return pipeline(spark, data_dir).verified()


def categorize_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified parcels with validated ZIPs, refreshed codes and land-use categories."""
    return pipeline(spark, data_dir).categorized()


def assign_census_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final table: categorised parcels with an unambiguous census tract."""
    run = pipeline(spark, data_dir)
    run.final_csv()
    return run.final()


def assign_tracts_by_distinct_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tract assignment where only parcels naming two different tracts are ambiguous."""
    return pipeline(spark, data_dir).final(distinct_tracts=True)


def export_final_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final table written as one headered CSV file and read back as text."""
    path = pipeline(spark, data_dir).final_csv()
    return scan_csv(spark, path)


def parcel_tax_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage from the raw tables to the final table; a stopped run goes on at its first missing stage."""
    out = unfinished_run(spark, "full_run", data_dir)
    final = ParcelTaxRun(spark, data_dir, out).run_all()
    finish_run(spark, out)
    return final


def crosswalk_ambiguous_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels the tract crosswalk maps more than once."""
    return categorize.ambiguous_parcels(tables.read_table(spark, data_dir, tables.TRACT_CROSSWALK))


def clean_tract_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crosswalk reduced to parcels with exactly one row."""
    return categorize.clean_crosswalk(tables.read_table(spark, data_dir, tables.TRACT_CROSSWALK))


# -- reports ------------------------------------------------------------------
def productive_parcel_tax_per_acre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax per acre and major category of productive parcels, from collected amounts."""
    return reports.productive_parcels(pipeline(spark, data_dir).consolidated())


def tax_per_acre_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels, total tax, acreage and tax per acre of each census tract."""
    return reports.tax_per_acre_by(pipeline(spark, data_dir).final(), "TRACTCE")


def tax_per_acre_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels, total tax, acreage and tax per acre of each situs ZIP."""
    return reports.tax_per_acre_by(pipeline(spark, data_dir).final(), "situs_zip")


def tax_per_acre_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels, total tax, acreage and tax per acre of each city, case and spacing ignored."""
    return reports.tax_per_acre_by_city(pipeline(spark, data_dir).final())


def major_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels, total tax, acreage and tax per acre of each major land-use category."""
    return reports.tax_per_acre_by(pipeline(spark, data_dir).final(), "major_category")


def top_parcels_by_tax_per_acre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten parcels with the highest tax per acre in each city."""
    return reports.top_parcels_by_tax_per_acre(pipeline(spark, data_dir).final())


def category_tax_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each city's total tax paid by each major land-use category."""
    return reports.category_tax_share_by_city(pipeline(spark, data_dir).final())


def vacant_land_share_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each tract's parcel acreage that is vacant land."""
    return reports.vacant_land_share_by_tract(pipeline(spark, data_dir).final())


def assessed_value_per_acre_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessed value per acre of each tract, from the clean roll and the unambiguous crosswalk."""
    run = pipeline(spark, data_dir)
    return reports.assessed_value_per_acre_by_tract(
        run.clean_roll(), categorize.clean_crosswalk(run.raw(tables.TRACT_CROSSWALK))
    )


def approx_tax_per_acre_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of tax per acre per major category."""
    return reports.approx_tax_per_acre_quantiles(pipeline(spark, data_dir).final())


def discrepancy_rate_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, first and final disputes and the final dispute rate per situs ZIP."""
    return reports.discrepancy_rate_by_zip(pipeline(spark, data_dir).verified())


def audit_sample_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh random draw of up to 20 disputed parcels per ZIP."""
    seed = random.SystemRandom().randrange(1 << 62)
    return reports.audit_sample_by_zip(pipeline(spark, data_dir).verified(), seed)


# -- streams ------------------------------------------------------------------
def _stream_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    from taxlot.streaming.jobs import read_stream

    return read_stream(spark, tables.table_path(data_dir, name), tables.read_table(spark, data_dir, name).schema)


def stream_ledger_2m_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode main-bill records as ledger lines arrive, appending to the typed 2M table."""
    from taxlot.streaming.jobs import run_to_end, start_ledger_2m_ingest

    out = unfinished_run(spark, "stream_ledger_2m", data_dir)
    run_to_end(start_ledger_2m_ingest(_stream_of(spark, data_dir, tables.LEDGER_LINES), f"{out}/table", f"{out}/checkpoint"))
    finish_run(spark, out)
    return spark.read.parquet(f"{out}/table")


def stream_dedup_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged response once, as the lookup log streams in."""
    from taxlot.streaming.jobs import run_to_end, start_dedup_log

    out = unfinished_run(spark, "stream_dedup", data_dir)
    run_to_end(start_dedup_log(_stream_of(spark, data_dir, tables.FETCHED_PAGES), f"{out}/table", f"{out}/checkpoint"))
    finish_run(spark, out)
    return spark.read.parquet(f"{out}/table")


def stream_current_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcel's current amount, kept up to date as lookup responses stream in."""
    from taxlot.streaming.jobs import run_to_end, start_current_amounts

    out = unfinished_run(spark, "stream_current", data_dir)
    run_to_end(start_current_amounts(_stream_of(spark, data_dir, tables.FETCHED_PAGES), f"{out}/table", f"{out}/checkpoint"))
    finish_run(spark, out)
    return read_newest(spark, f"{out}/table", "parcel_no")


def stream_fetch_outcomes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses and failures per run and hour, kept up to date as the log streams in."""
    from taxlot.streaming.jobs import run_to_end, start_hourly_outcomes

    out = unfinished_run(spark, "stream_hourly", data_dir)
    pages = _stream_of(spark, data_dir, tables.FETCHED_PAGES)
    run_to_end(start_hourly_outcomes(pages, f"{out}/table", f"{out}/checkpoint"))
    finish_run(spark, out)
    return read_newest(spark, f"{out}/table", ["run", "window_start"])


# -- owners and models --------------------------------------------------------
def owner_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels grouped into clusters linked by shared owner names or mailing addresses."""
    from taxlot.plans.owners import owner_clusters as clusters

    return clusters(pipeline(spark, data_dir).clean_roll(), fresh_folder(spark, "owner_clusters"))


def impute_missing_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """A predicted tax for every roll parcel, learned from parcels with known amounts."""
    from taxlot.plans.impute import impute

    run = pipeline(spark, data_dir)
    return impute(run.clean_roll(), run.backfilled())
