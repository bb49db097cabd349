"""The parcel map's next release: its attribute files read in parallel, and what they change.

Each file is one dBASE III table in a binary column. Its header gives the fields'
places, so a file is cut into runs of whole records, which are spread over all tasks
and read with built-in functions. A large file thus takes no longer than many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxlot.functions.text import trimmed

FIELDS = {"parcel_no": "APN", "PUC": "PUC", "City": "City", "ZipCode": "ZipCode"}
ATTRIBUTES = ("PUC", "City", "ZipCode")
RECORDS_PER_RUN = 10_000
FIRST_FIELD, FIELD_BYTES = 32, 32


def _number(content: Column, at: Column | int, size: int) -> Column:
    """An unsigned little-endian number of ``size`` bytes, ``at`` counting from 0."""
    byte = lambda i: F.conv(F.hex(F.substring(content, F.lit(1 + i) + at, F.lit(1))), 16, 10).cast("long")
    return sum((byte(i) * 256**i for i in range(1, size)), byte(0))


def with_layout(files: DataFrame) -> DataFrame:
    """Each file with its record count and sizes, the places of the wanted fields, and what is wrong with it."""
    content = F.col("content")
    sized = files.select(
        "file_name",
        "content",
        F.octet_length(content).cast("long").alias("_size"),
        _number(content, 0, 1).alias("_kind"),
        _number(content, 4, 4).alias("_records"),
        _number(content, 8, 2).alias("_start"),
        _number(content, 10, 2).alias("_width"),
    )
    room = F.greatest(F.floor((F.least("_start", "_size") - FIRST_FIELD) / FIELD_BYTES), F.lit(0)).cast("int")
    at = lambda i: F.lit(FIRST_FIELD) + i * FIELD_BYTES
    field = lambda i: F.struct(
        F.substring_index(F.decode(F.substring(content, at(i) + 1, F.lit(11)), "ISO-8859-1"), "\0", 1).alias("name"),
        _number(content, at(i) + 16, 1).cast("int").alias("width"),
    )
    listed = F.when(room > 0, F.transform(F.sequence(F.lit(0), room - 1), field)).otherwise(F.array().cast("array<struct<name: string, width: int>>"))
    # The list of fields ends with a carriage return in place of a name.
    end = F.array_position(F.transform("_listed", lambda f: F.startswith(f["name"], F.lit("\r"))), True)
    fields = F.when(end > 0, F.slice("_listed", F.lit(1), end.cast("int") - 1)).otherwise(F.col("_listed"))
    laid = sized.withColumn("_listed", listed).withColumn("_fields", fields)
    widths = lambda n: F.aggregate(F.slice("_fields", F.lit(1), n), F.lit(1), lambda a, f: a + f["width"])
    for column, name in FIELDS.items():
        place = F.array_position(F.transform("_fields", lambda f: f["name"]), F.lit(name)).cast("int")
        laid = laid.withColumn(
            f"_{column}", F.when(place > 0, F.struct((widths(place - 1) + 1).alias("at"), F.get("_fields", place - 1)["width"].alias("width")))
        )
    missing = F.lit(False)
    for column in FIELDS:
        missing = missing | F.col(f"_{column}").isNull()
    is_table = (F.col("_kind") == 3) & (F.col("_start") > FIRST_FIELD) & (F.col("_width") == widths(F.size("_fields")))
    fault = (
        F.when(~F.coalesce(is_table, F.lit(False)), "not a dBASE III table")
        .when(missing, "a field is missing")
        .when(F.col("_size") < F.col("_start") + F.col("_records") * F.col("_width"), "cut short")
    )
    return laid.withColumn("fault", fault).drop("_listed", "_fields", "_kind", "_size")


def broken_files(files: DataFrame) -> DataFrame:
    """The names of files that cannot be read whole, with the fault."""
    return with_layout(files).where(F.col("fault").isNotNull()).select("file_name", "fault")


def release_attributes(files: DataFrame, records_per_run: int = RECORDS_PER_RUN) -> DataFrame:
    """One row per record that is not marked deleted: ``parcel_no``, ``PUC``, ``City``, ``ZipCode``.

    Surrounding blanks are removed and blank fields are NULL. Broken files give no rows.
    """
    good = with_layout(files).where(F.col("fault").isNull() & (F.col("_records") > 0))
    places = [f"_{column}" for column in FIELDS]
    run = F.sequence(F.lit(0).cast("long"), F.col("_records") - 1, F.lit(records_per_run).cast("long"))
    size = (F.col("_width") * records_per_run).cast("int")
    start = (F.col("_start") + F.col("_first") * F.col("_width") + 1).cast("int")
    count = F.least(F.col("_records") - F.col("_first"), F.lit(records_per_run)).cast("int")
    runs = good.select("content", "_start", "_width", "_records", *places, F.explode(run).alias("_first")).select(
        F.substring("content", start, size).alias("_run"), count.alias("_count"), F.col("_width").cast("int").alias("_width"), *places
    )
    record = F.substring("_run", F.col("_i") * F.col("_width") + 1, F.col("_width"))
    records = runs.repartition(files.sparkSession.sparkContext.defaultParallelism * 2).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("_count") - 1)).alias("_i")
    ).select(record.alias("_record"), *places)
    text = lambda place: trimmed(F.decode(F.substring("_record", F.col(f"{place}.at"), F.col(f"{place}.width")), "ISO-8859-1"))
    return records.where(F.substring("_record", F.lit(1), F.lit(1)) != F.lit(b"*")).select(
        *[F.nullif(text(f"_{column}"), F.lit("")).alias(column) for column in FIELDS]
    )


def release_changes(present: DataFrame, release: DataFrame) -> DataFrame:
    """Parcels that the release adds, removes or gives other attributes.

    A parcel's attributes are the set of its features' use code, city and ZIP, so a
    feature drawn twice counts once.
    """
    clean = lambda c: F.nullif(trimmed(c), F.lit("")).alias(c)
    sides = [
        df.select(*[clean(c) for c in ("parcel_no", *ATTRIBUTES)], F.lit(old).alias("_old"), F.lit(not old).alias("_new"))
        for df, old in ((present, True), (release, False))
    ]
    entries = sides[0].unionByName(sides[1]).where(F.col("parcel_no").isNotNull())
    entries = entries.groupBy("parcel_no", *ATTRIBUTES).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    codes = lambda side: F.array_sort(F.collect_set(F.when(F.col(side), F.col("PUC"))))
    parcels = entries.groupBy("parcel_no").agg(
        F.max("_old").alias("_old"),
        F.max("_new").alias("_new"),
        F.max(F.col("_old") != F.col("_new")).alias("_differs"),
        codes("_old").alias("old_codes"),
        codes("_new").alias("new_codes"),
    )
    change = F.when(~F.col("_old"), "added").when(~F.col("_new"), "removed").otherwise("changed")
    return parcels.where("_differs").select("parcel_no", change.alias("change"), "old_codes", "new_codes")
