"""The raw input tables, one Parquet file each in an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The inputs the pipeline receives, as delivered.
ROLL_ROWS = "roll_rows"
LEDGER_LINES = "ledger_lines"
FETCHED_PAGES = "fetched_pages"
PARCEL_SHAPES = "parcel_shapes"
TRACT_CROSSWALK = "tract_crosswalk"
ZIP_CODES = "zip_codes"
FINISHED_ZIPS = "finished_zips"
RECORDED_PAGES = "recorded_pages"
MAP_RELEASE_FILES = "map_release_files"

RAW_TABLES = (
    ROLL_ROWS,
    LEDGER_LINES,
    FETCHED_PAGES,
    PARCEL_SHAPES,
    TRACT_CROSSWALK,
    ZIP_CODES,
    FINISHED_ZIPS,
    RECORDED_PAGES,
    MAP_RELEASE_FILES,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table in an input folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from an input folder."""
    return spark.read.parquet(table_path(data_dir, name))
