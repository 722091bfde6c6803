"""Shared storage for jobs: where checkpoints and saved outputs live.

Jobs save intermediate and final tables under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never on a machine-local path. When a
session has none set (a local test session), a fresh folder is made for it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Local sessions without the setting get a fresh temporary folder; any other
    session without it is an error, because executors need a shared path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="skycast-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs.

    The folder name carries a fingerprint of the input files (path, size and
    modification time), so a rerun over unchanged inputs finds its earlier
    outputs and changed inputs get a folder of their own. The session setting
    ``skycast.workspace.tag`` keeps a set of runs apart from all others (for
    example to time jobs from scratch).
    """
    digest = hashlib.sha1()
    for path in inputs:
        digest.update(path.encode())
        for name, length, changed in list_files(spark, path):
            digest.update(f"{name}:{length}:{changed}".encode())
    return f"{base_folder(spark)}/{job}/{digest.hexdigest()[:16]}"


def base_folder(spark: SparkSession) -> str:
    """The folder under which jobs keep their saved outputs."""
    tag = spark.conf.get("skycast.workspace.tag", None)
    return f"{shared_root(spark)}/skycast" + (f"/tag={tag}" if tag else "")


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job."""
    return f"{base_folder(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_status(spark: SparkSession, path: str) -> list[tuple[str, int, int, bool]]:
    """(name, length, modification time, is_dir) of the entries under a path."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        out.append((st.getPath().getName(), int(st.getLen()), int(st.getModificationTime()), bool(st.isDirectory())))
    return sorted(out)


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of all files under a path, at any depth."""
    fs, hpath = _fs(spark, path)
    out = []
    if fs.exists(hpath):
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def settings_key(*settings) -> str:
    """A short name for settings that shape a saved output; equal settings, equal name."""
    return hashlib.sha1(repr(settings).encode()).hexdigest()[:12]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a pointer) in one go."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def committed_attempt(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> str | None:
    """The first attempt under ``folder`` whose output was committed (has ``marker``)."""
    for name, _, _, is_dir in list_status(spark, folder):
        if is_dir and name.startswith("attempt=") and exists(spark, f"{folder}/{name}/{marker}"):
            return f"{folder}/{name}"
    return None


def new_attempt(folder: str) -> str:
    """A fresh attempt folder under ``folder``; a stopped attempt is never reused."""
    return f"{folder}/attempt={uuid.uuid4().hex[:12]}"


def save_or_load(spark: SparkSession, folder: str, build, partition_by: list[str] | None = None):
    """Read the table saved under ``folder``, or build, save and read it.

    Each save goes to a new attempt folder and counts once Spark commits it,
    so a rerun after a stop reuses finished work and ignores unfinished work.
    """
    done = committed_attempt(spark, folder)
    if done is None:
        done = new_attempt(folder)
        writer = build().write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(done)
    return spark.read.parquet(done)
