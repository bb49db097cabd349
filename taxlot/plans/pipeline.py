"""The full parcel-tax pipeline, stage by stage, with every stage's table written.

Stages read only what earlier stages wrote. A stage whose table is already
committed (its ``_SUCCESS`` marker exists) is read instead of recomputed,
so a rerun after a stop resumes at the first stage whose output is missing.
Collection is incremental per ZIP: a ZIP is marked finished only after its
folder is committed, and a restart collects only unfinished ZIPs.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlot.operators.relational import null_safe_anti_join
from taxlot.plans import amounts, categorize, fetch_log, ledger, reconcile, roll
from taxlot.plans.amounts import COLLECTED_SCHEMA, Lookup
from taxlot.sources import tables
from taxlot.sources.files import (
    scan_parquet,
    scan_partitioned,
    sink_csv,
    sink_parquet,
    sink_partitions,
)
from taxlot.workspace import committed

log = logging.getLogger(__name__)

_STAGE_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def stage_lock(path: str) -> threading.Lock:
    """One lock per stage table, so concurrent jobs in this process build a stage once."""
    with _LOCKS_GUARD:
        return _STAGE_LOCKS.setdefault(path, threading.Lock())


class ParcelTaxRun:
    """One pipeline run over the raw tables in ``data_dir``, writing under ``out``.

    ``lookups`` maps a lookup run ('collect', 'backfill', 'reverify') to a
    lookup callable; by default each is answered from the logged responses
    of that run in the ``fetched_pages`` table.

    Raw files may replace their tables: ``roll_shards`` (the assessor's CSV
    shards), ``ledger_extract`` (the treasurer's fixed-width text file) and
    ``parcel_dbf`` (the parcel map's .dbf attribute table).
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out: str,
        *,
        lookups: dict[str, Lookup] | None = None,
        roll_shards: list[str] | None = None,
        ledger_extract: str | None = None,
        parcel_dbf: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.out = out.rstrip("/")
        self._lookups = lookups
        self.roll_shards = roll_shards
        self.ledger_extract = ledger_extract
        self.parcel_dbf = parcel_dbf

    # -- plumbing -----------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def raw(self, name: str) -> DataFrame:
        """A raw input: from its raw files when given, else its table in ``data_dir``."""
        if name == tables.ROLL_ROWS and self.roll_shards:
            return roll.read_roll_shards(self.spark, self.roll_shards)
        if name == tables.LEDGER_LINES and self.ledger_extract:
            return ledger.read_extract(self.spark, self.ledger_extract)
        if name == tables.PARCEL_SHAPES and self.parcel_dbf:
            from taxlot.sources.dbf import read_dbf

            return read_dbf(self.spark, self.parcel_dbf, ["APN", "PUC", "City", "ZipCode"])
        return tables.read_table(self.spark, self.data_dir, name)

    def stage(self, name: str, build: Callable[[], DataFrame], partition_by: str | None = None) -> DataFrame:
        """The committed table ``name``, built and written first when missing.

        ``partition_by`` writes one folder per value of that column, so
        later filters on it read only the matching folders.
        """
        path = self.path(name)
        with stage_lock(path):
            if not committed(self.spark, path):
                df = build()
                if partition_by:
                    df.write.mode("overwrite").partitionBy(partition_by).parquet(path)
                else:
                    sink_parquet(df, path)
        df = scan_parquet(self.spark, path)
        if partition_by:
            df = df.select(*[c for c in df.columns if c != partition_by], partition_by)
        return df

    def lookup(self, run: str) -> Lookup:
        if self._lookups and run in self._lookups:
            return self._lookups[run]
        return fetch_log.ResponseLog(self.page_outcomes(), run).lookup

    # -- inputs -------------------------------------------------------------
    def clean_roll(self) -> DataFrame:
        """The clean roll: 79 roll columns in lower case plus the three added ones."""
        return self.stage("clean_roll", lambda: roll.clean_roll(self.raw(tables.ROLL_ROWS)))

    def ledger_records(self, layout: str | None = None) -> DataFrame:
        """The ledger extract cut into 550-character records; with ``layout``, only the folder of that type is read."""
        records = self.stage(
            "ledger_records", lambda: ledger.with_layout(ledger.cut_records(self.raw(tables.LEDGER_LINES))), partition_by="layout"
        )
        return (records if layout is None else records.where(F.col("layout") == layout)).drop("layout")

    def ledger_table(self, tag: str) -> DataFrame:
        """The typed table of one record type ('2M', '2S' or '2P')."""
        return self.stage(f"ledger_{tag.lower()}", lambda: ledger.decode(self.ledger_records(tag), tag))

    def parcel_attributes(self) -> DataFrame:
        return self.stage(
            "parcel_attributes", lambda: categorize.parcel_attributes(self.raw(tables.PARCEL_SHAPES))
        )

    def page_outcomes(self) -> DataFrame:
        """Each logged response once, with its amount; the source of the logged lookups."""
        return self.stage(
            "page_outcomes", lambda: fetch_log.page_outcomes(self.raw(tables.FETCHED_PAGES)), partition_by="run"
        ).select(*fetch_log.OUTCOME_COLUMNS)

    # -- collection ---------------------------------------------------------
    def finished_zips(self) -> DataFrame:
        """ZIPs (``situs_zip``, NULL included) whose collected folder is committed."""
        path = self.path("collected_progress")
        if committed(self.spark, path):
            return scan_parquet(self.spark, path).select("situs_zip")
        return self.spark.createDataFrame([], "situs_zip string")

    def collect(self, already_finished: DataFrame | None = None) -> DataFrame:
        """Collect amounts for every ZIP not yet finished and return all collected rows.

        ``already_finished`` lists ZIPs (``situs_zip``) finished by earlier
        runs elsewhere; they are skipped. Rows of the pending ZIPs are
        written in one job, one folder per ZIP, replacing only those folders;
        then the ZIPs are recorded as finished.
        """
        clean = self.clean_roll()
        with stage_lock(self.path("collected")):
            done = self.finished_zips()
            if already_finished is not None:
                done = done.unionByName(already_finished.select("situs_zip"))
            pending = null_safe_anti_join(clean, done, "situs_zip")
            waiting = pending.count()
            log.info("%d rows await collection", waiting)
            if waiting:
                rows = amounts.collect(pending, self.lookup("collect"), self.path("collect_lookups"))
                sink_partitions(rows, self.path("collected"), "situs_zip")
                pending.select("situs_zip").distinct().write.mode("append").parquet(self.path("collected_progress"))
        return self.collected()

    def collected(self) -> DataFrame:
        """All collected folders read back as one table (folder column dropped)."""
        # Progress is recorded only after the folders it names are complete.
        if not committed(self.spark, self.path("collected_progress")):
            return self.spark.createDataFrame([], COLLECTED_SCHEMA)
        return scan_partitioned(self.spark, self.path("collected"), COLLECTED_SCHEMA)

    # -- later stages -------------------------------------------------------
    def consolidated(self) -> DataFrame:
        def build() -> DataFrame:
            self.collect()
            return amounts.consolidate(self.collected())

        return self.stage("consolidated", build)

    def backfilled(self) -> DataFrame:
        return self.stage(
            "backfilled",
            lambda: amounts.backfill(self.consolidated(), self.lookup("backfill"), self.path("backfill_lookups")),
        )

    def reconciled(self, *, split: bool = False, missing_as_zero: bool = False) -> DataFrame:
        """Amounts with ledger totals and the first verification flag."""
        name = "reconciled" + ("_full_key" if split else "") + ("_missing_as_zero" if missing_as_zero else "")
        return self.stage(
            name,
            lambda: reconcile.reconcile(
                self.backfilled(),
                self.ledger_table("2M"),
                self.ledger_table("2S"),
                split=split,
                missing_as_zero=missing_as_zero,
            ),
        )

    def verified(self) -> DataFrame:
        def build() -> DataFrame:
            rows, disputed = reconcile.reverify(
                self.reconciled(), self.lookup("reverify"), self.path("reverify_lookups")
            )
            sink_parquet(disputed, self.path("rescraped_disputed"))
            return rows

        return self.stage("verified", build)

    def categorized(self) -> DataFrame:
        return self.stage(
            "categorized",
            lambda: categorize.categorize(
                self.verified(), self.clean_roll(), self.parcel_attributes(), self.raw(tables.ZIP_CODES)
            ),
        )

    def final(self, *, distinct_tracts: bool = False) -> DataFrame:
        """The final per-parcel table with census tracts."""
        name = "final_distinct_tracts" if distinct_tracts else "final"
        return self.stage(
            name,
            lambda: categorize.assign_tracts(
                self.categorized(), self.raw(tables.TRACT_CROSSWALK), distinct_tracts=distinct_tracts
            ),
        )

    def final_csv(self) -> str:
        """Write the final table as one headered CSV file and return its folder."""
        path = self.path("final_csv")
        final = self.final()
        with stage_lock(path):
            if not committed(self.spark, path):
                sink_csv(final, path)
        return path

    def run_all(self) -> DataFrame:
        """Run every stage in order and return the final rows."""
        self.clean_roll()
        for tag in ledger.RECORD_TYPES:
            self.ledger_table(tag)
        self.parcel_attributes()
        self.collect()
        self.consolidated()
        self.backfilled()
        self.reconciled()
        self.verified()
        self.categorized()
        self.final()
        self.final_csv()
        return self.final()

