"""Where jobs keep the tables they write.

Stage outputs, lookup results and streaming progress live under the shared
folder that the cluster names in ``spark.checkpoint.dir``; that folder is
visible to every executor and survives executor loss. Only a local session
without that setting gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

from taxlot.sources.tables import RAW_TABLES

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh folder, which is
    then also registered as its checkpoint folder. A cluster session without
    it is an error: a machine-local folder would be lost with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that all executors share"
        )
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="taxlot-")
        sc.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def session_folder(spark: SparkSession, *parts: str) -> str:
    """A folder private to this Spark application under the shared root."""
    app = spark.sparkContext.applicationId
    return "/".join([shared_root(spark), "taxlot", app, *parts])


def dataset_folder(spark: SparkSession, data_dir: str) -> str:
    """The folder where pipeline stages over ``data_dir`` are materialised.

    One folder per state of the inputs and application: reports over the same
    inputs reuse the stage tables, and changed inputs get new ones.
    """
    return session_folder(spark, "datasets", fingerprint(spark, data_dir))


def fingerprint(spark: SparkSession, data_dir: str) -> str:
    """A digest of the input folder's path and its raw tables' files, sizes and modification times."""
    fs, root = file_system(spark, data_dir.rstrip("/"))
    state = [data_dir.rstrip("/")]
    for name in RAW_TABLES:
        table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, f"{name}.parquet")
        if fs.exists(table):
            files = fs.listFiles(table, True)
            while files.hasNext():
                f = files.next()
                state.append(f"{f.getPath().toUri().getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(state)).encode()).hexdigest()[:12]


def unfinished_run(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of the last run of ``job`` over these inputs that did not finish, or a new one.

    It lies under the shared folder, whatever the application, so a run that
    was stopped goes on where it left off. ``finish_run`` marks it as done.
    """
    root = f"{shared_root(spark)}/taxlot/jobs/{job}-{fingerprint(spark, data_dir)}"
    k = 0
    while path_exists(spark, f"{root}/{k}/_FINISHED"):
        k += 1
    return f"{root}/{k}"


def finish_run(spark: SparkSession, folder: str) -> None:
    """Mark a run as finished, so the next one starts afresh."""
    fs, path = file_system(spark, f"{folder}/_FINISHED")
    fs.create(path, True).close()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job."""
    return session_folder(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system Spark uses."""
    fs, p = file_system(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    fs, p = file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries in a folder; none if it does not exist."""
    fs, p = file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path itself."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")
