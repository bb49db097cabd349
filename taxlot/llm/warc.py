"""Write records to WARC archives and read them back as chunk rows.

Payloads travel as rows of one record and chunk number, so neither writing nor
reading holds a whole payload. While reading, every chunk carries the digest
and the size of the payload up to its end; those of the last chunk are the
payload's own. Repeated payloads are stored once and referred to afterwards.

Executors open archives through ``pyarrow.fs``, which reaches local folders
that all machines share as well as object stores and HDFS.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlot.llm.tables import attach, written
from taxlot.llm.text import or_empty
from taxlot.workspace import fresh_folder

CHUNK = 1_000_000


def _open(path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop may print a local address as file:/x, which needs three slashes here.
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!//)/*", "file:///", path))


def _record_id(record: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=(record % 2**64) << 64 | 0x8000_0000_0000_0000)}>"


def _record_number(record_id: str) -> int:
    n = uuid.UUID(record_id[len("<urn:uuid:") : -1]).int >> 64
    return n - 2**64 if n >= 2**63 else n


def _header(row: dict, date: str) -> bytes:
    lines = [
        "WARC/1.1",
        f"WARC-Type: {row['_type']}",
        f"WARC-Record-ID: {_record_id(row['_record'])}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{row['_digest']}",
    ]
    if row["_url"]:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", "%20", row["_url"]))
    if row["_refers"] is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: {_record_id(row['_refers'])}")
    lines.append("Content-Type: text/html; charset=utf-8")
    lines.append(f"Content-Length: {row['_length'] if row['_refers'] is None else 0}")
    return "\r\n".join([*lines, "", ""]).encode()


def _write(folder: str, date: str):
    """Write each task's chunk rows, in order, to an archive of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        # A repeated attempt writes another file; only the paths of the
        # attempts that Spark counts are returned and read.
        name = f"{uuid.uuid4().hex}.warc"
        records = 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                for row in batch.to_pylist():
                    if row["_chunk"] == 0:
                        out.write((b"\r\n\r\n" if records else b"") + _header(row, date))
                        records += 1
                    out.write(row["_content"])
            if records:
                out.write(b"\r\n\r\n")
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([records], pa.int64())})

    return run


def _read(chunk: int, content: bool):
    """Chunk rows of each archive named by ``path``."""

    def records(path: str) -> Iterator[tuple]:
        store, name = _open(path)
        with store.open_input_stream(name, buffer_size=1 << 20) as stream:
            buffer = b""
            while True:
                while b"\r\n\r\n" not in buffer:
                    more = stream.read(1 << 16)
                    if not more:
                        break
                    buffer += more
                head, found, buffer = buffer.partition(b"\r\n\r\n")
                if not found:
                    return
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                refers = fields.get("WARC-Refers-To")
                about = (
                    _record_number(fields["WARC-Record-ID"]),
                    fields["WARC-Type"],
                    _record_number(refers) if refers else None,
                    fields.get("WARC-Target-URI"),
                )
                left, number, digest, size = int(fields["Content-Length"]), 0, hashlib.sha256(), 0
                while left or not number:
                    want = min(left, chunk)
                    while len(buffer) < want:
                        more = stream.read(max(want - len(buffer), 1 << 16))
                        if not more:
                            raise EOFError(f"{path} ends inside a record")
                        buffer += more
                    part, buffer = buffer[:want], buffer[want:]
                    digest.update(part)
                    left, size = left - want, size + want
                    yield (*about, number, size, digest.copy().hexdigest(), not left, part if content else None)
                    number += 1
                while len(buffer) < 4:
                    buffer += stream.read(4 - len(buffer)) or b"\r\n\r\n"
                buffer = buffer[4:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                ("record", pa.int64()),
                ("type", pa.string()),
                ("refers_to", pa.int64()),
                ("url", pa.string()),
                ("chunk", pa.int64()),
                ("size_so_far", pa.int64()),
                ("digest_so_far", pa.string()),
                ("last", pa.bool_()),
                ("content", pa.binary()),
            ]
        )
        for batch in batches:
            for path in batch.column("path").to_pylist():
                held: list[tuple] = []
                weight = 0
                for row in records(path):
                    held.append(row)
                    weight += len(row[-1] or b"") + 200
                    if weight > 4 * chunk:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)
                        held, weight = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)

    return run


def write_archives(
    pages: DataFrame,
    id_col: str = "page_id",
    payload_col: str = "html",
    url_col: str = "url",
    min_revisit_bytes: int = 100,
    date: str = "1970-01-01T00:00:00Z",
    chunk: int = CHUNK,
) -> DataFrame:
    """Write one WARC record per row and return the archives' ``path`` and ``records``.

    Of rows with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest id is stored in full as ``response``; the others become
    ``revisit`` records that refer to it. ``id_col`` is an integer. A NULL
    payload is empty, a NULL URL is left out, and rows with a NULL id are not
    written, as nothing could refer to them. Of rows with the same id, ties go
    to none: each becomes a record with that id.
    """
    payload = or_empty(payload_col).cast("binary")
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("_record"),
        F.col(url_col).alias("_url"),
        payload.alias("_payload"),
        F.octet_length(payload).cast("long").alias("_length"),
        F.sha2(payload, 256).alias("_digest"),
    )
    thin = written(rows.where(F.col("_length") >= min_revisit_bytes).select("_record", "_digest"), "payload-digests")
    stored = thin.groupBy("_digest").agg(F.min("_record").alias("_refers"), F.count("*").alias("_n")).where("_n > 1")
    revisits = thin.join(stored, "_digest").where(F.col("_record") != F.col("_refers")).select("_record", "_digest", "_refers").distinct()
    known = attach(rows, written(revisits, "revisits"), ["_record", "_digest"])
    full = F.col("_refers").isNull()
    count = F.when(full, F.greatest(F.ceil(F.col("_length") / chunk), F.lit(1))).otherwise(F.lit(1)).cast("int")
    chunks = known.withColumn("_chunk", F.explode(F.sequence(F.lit(0), count - 1))).select(
        "_record",
        "_url",
        "_length",
        "_digest",
        "_refers",
        F.when(full, F.lit("response")).otherwise(F.lit("revisit")).alias("_type"),
        "_chunk",
        F.when(full, F.substring("_payload", F.col("_chunk") * chunk + 1, F.lit(chunk))).otherwise(F.lit(b"")).alias("_content"),
    )
    folder = fresh_folder(pages.sparkSession, "archives")
    return written(chunks.mapInArrow(_write(folder, date), "path string, records long"), "archive-list").where("records > 0")


def read_archives(archives: DataFrame, chunk: int = CHUNK, content: bool = True) -> DataFrame:
    """The chunk table of the archives in ``path``.

    Columns: ``record``, ``type``, ``refers_to``, ``url``, ``chunk`` (from 0),
    ``size_so_far`` and ``digest_so_far`` (SHA-256 up to the chunk's end),
    ``last`` and ``content`` (NULL without ``content``). An empty payload has
    one empty chunk.
    """
    types = "record long, type string, refers_to long, url string, chunk long, size_so_far long, digest_so_far string, last boolean, content binary"
    return archives.select("path").repartition(max(archives.count(), 1)).mapInArrow(_read(chunk, content), types)


def resolved_payloads(chunks: DataFrame) -> DataFrame:
    """Size and digest of every record's payload; a revisit has those of the record it refers to."""
    ends = chunks.where("last").select("record", "type", "refers_to", "size_so_far", "digest_so_far")
    stored = ends.where("type = 'response'").select(
        F.col("record").alias("refers_to"), F.col("size_so_far").alias("_size"), F.col("digest_so_far").alias("_digest")
    )
    return ends.join(stored.dropDuplicates(["refers_to"]), "refers_to", "left").select(
        "record",
        F.coalesce("_size", "size_so_far").alias("payload_bytes"),
        F.coalesce("_digest", "digest_so_far").alias("payload_digest"),
        "type",
        "refers_to",
    )
