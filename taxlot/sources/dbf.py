"""A Spark data source for dBASE (.dbf) tables, such as a shapefile's attribute table.

A .dbf file is a header (record count, header length, record length, field
descriptors) followed by fixed-length records, each starting with a
deletion flag. Files are read by byte ranges through the file system that their
address names (a local path, ``file://``, ``hdfs://``, ``s3://``). The reader splits the records into ranges, one input
partition each, so executors read one file in parallel; deleted records are
skipped and every field is returned as text with its padding removed.

Register once per session, then read::

    spark.dataSource.register(DbfDataSource)
    spark.read.format("dbf").option("records_per_partition", 100000).load(path)
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

from pyarrow import NativeFile, fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

# Shared storage answers few large reads faster than many small ones.
RECORDS_AT_ONCE = 10_000


def open_file(path: str) -> NativeFile:
    """A file of any file system, open for reading at any place."""
    system, name = fs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))
    return system.open_input_file(name)


def read_header(path: str) -> tuple[int, int, int, list[tuple[str, str, int]]]:
    """(record count, header length, record length, [(name, type, width), ...]) of a .dbf file."""
    with open_file(path) as fh:
        head = fh.read(32)
        count, header_len, record_len = struct.unpack("<IHH", head[4:12])
        fields = []
        while True:
            desc = fh.read(32)
            if not desc or desc[0] == 0x0D:
                break
            name = desc[:11].split(b"\x00", 1)[0].decode("ascii")
            fields.append((name, chr(desc[11]), desc[16]))
    return count, header_len, record_len, fields


class _RecordRange(InputPartition):
    def __init__(self, start: int, stop: int):
        self.start = start
        self.stop = stop


class DbfReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, records_per_partition: int, encoding: str):
        self.path = path
        self.schema = schema
        self.records_per_partition = records_per_partition
        self.encoding = encoding

    def partitions(self) -> list[InputPartition]:
        count, _, _, _ = read_header(self.path)
        step = self.records_per_partition
        return [_RecordRange(i, min(i + step, count)) for i in range(0, count, step)] or [_RecordRange(0, 0)]

    def read(self, partition: _RecordRange) -> Iterator[tuple]:
        _, header_len, record_len, fields = read_header(self.path)
        offsets, pos = {}, 1
        for name, _kind, width in fields:
            offsets[name] = (pos, width)
            pos += width
        wanted = [offsets[f.name] for f in self.schema.fields]
        with open_file(self.path) as fh:
            fh.seek(header_len + partition.start * record_len)
            for k in range(partition.start, partition.stop):
                if (k - partition.start) % RECORDS_AT_ONCE == 0:
                    chunk = fh.read(min(RECORDS_AT_ONCE, partition.stop - k) * record_len)
                at = (k - partition.start) % RECORDS_AT_ONCE * record_len
                rec = chunk[at : at + record_len]
                if len(rec) < record_len:
                    break
                if rec[:1] == b"*":
                    continue
                row = []
                for start, width in wanted:
                    text = rec[start:start + width].decode(self.encoding, errors="replace").strip(" \x00")
                    row.append(text if text else None)
                yield tuple(row)


class DbfDataSource(DataSource):
    """``format("dbf")``: options ``path``, ``columns`` (comma-separated, default all),
    ``records_per_partition`` (default 100000) and ``encoding`` (default latin-1)."""

    @classmethod
    def name(cls) -> str:
        return "dbf"

    def schema(self) -> StructType:
        _, _, _, fields = read_header(self.options["path"])
        names = [f[0] for f in fields]
        if self.options.get("columns"):
            wanted = [c.strip() for c in self.options["columns"].split(",")]
            missing = set(wanted) - set(names)
            if missing:
                raise ValueError(f"columns not in the table: {sorted(missing)}")
            names = wanted
        return StructType([StructField(n, StringType()) for n in names])

    def reader(self, schema: StructType) -> DataSourceReader:
        return DbfReader(
            self.options["path"],
            schema,
            int(self.options.get("records_per_partition", 100_000)),
            self.options.get("encoding", "latin-1"),
        )


def read_dbf(spark, path: str, columns: list[str] | None = None, records_per_partition: int = 100_000):
    """Read a .dbf table with Spark, registering the source on first use."""
    spark.dataSource.register(DbfDataSource)
    reader = spark.read.format("dbf").option("path", path).option("records_per_partition", records_per_partition)
    if columns:
        reader = reader.option("columns", ",".join(columns))
    return reader.load()
