"""File sources and sinks: CSV scans with declared schemas, Parquet and CSV
targets, small control files, versioned tables and run state.

Paths may be on any Hadoop-compatible file system; file-system operations go
through the session's Hadoop configuration so the same code runs against a
local folder in tests and shared storage on a cluster.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ---------------------------------------------------------------- scans

def scan_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """CSV with a declared schema; ``header`` says whether the first line holds names.

    Malformed cells become NULL (PERMISSIVE mode) and are caught by the
    validation steps downstream rather than failing the scan.
    """
    return (spark.read.schema(schema)
            .option("header", str(bool(header)).lower())
            .option("mode", "PERMISSIVE")
            .csv(path))


def scan_csv_headerless(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Positional flat file: columns are taken in file order from ``schema``."""
    return scan_csv(spark, path, schema, header=False)


# ---------------------------------------------------------------- file system

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small control file atomically: write a uniquely named sibling,
    then rename it over the target in one step (Hadoop ``FileContext`` rename
    with overwrite), so readers see the old or the new file, never a part."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    fs = target.getFileSystem(conf)
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename_cls = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    opts = spark.sparkContext._gateway.new_array(rename_cls, 1)
    opts[0] = rename_cls.OVERWRITE
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    fc.rename(fs.makeQualified(tmp), fs.makeQualified(target), opts)


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small control file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep intermediate tables write there. When the
    setting is missing on a local session (tests, a laptop), a fresh local
    folder is taken and registered; on a cluster a missing setting is an error,
    since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="finspark-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared work folder for one run."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------- sinks

def write_parquet(df: DataFrame, path: str, partitions: int | None = None,
                  partition_by: list[str] | None = None) -> int:
    """Overwrite a Parquet target and return the number of rows written.

    The count is taken with ``observe`` during the write itself, so the target
    is computed once. ``partitions`` sets the file count with ``coalesce`` (no
    extra shuffle); ``partition_by`` adds directory partitioning, whose columns
    should be of low cardinality.
    """
    obs = Observation("write_count")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if partitions:
        out = out.coalesce(partitions)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def write_rejects_csv(df: DataFrame, path: str) -> int:
    """Write rejected rows as a CSV folder, always overwriting.

    Every task writes its own part, each with a header, so a large reject side
    is no bottleneck. An empty reject set still replaces an earlier run's files.
    """
    obs = Observation("reject_count")
    (df.observe(obs, F.count(F.lit(1)).alias("rows"))
       .write.mode("overwrite").option("header", "true").csv(path))
    return int(obs.get["rows"])


# ---------------------------------------------------------------- versioned tables

_VERSION_PREFIX = "version="


def _versions(spark: SparkSession, base: str) -> list[int]:
    out = []
    for name in list_children(spark, base):
        if name.startswith(_VERSION_PREFIX):
            digits = name[len(_VERSION_PREFIX):]
            if digits.isdigit() and path_exists(spark, f"{base}/{name}/_SUCCESS"):
                out.append(int(digits))
    return sorted(out)


def latest_version_path(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest complete version of a versioned table, if any."""
    versions = _versions(spark, base)
    return f"{base}/{_VERSION_PREFIX}{versions[-1]:06d}" if versions else None


def write_new_version(df: DataFrame, base: str, partitions: int | None = None) -> tuple[str, int]:
    """Write ``df`` as the next version of the table at ``base``.

    Each version is its own folder, and a version counts only once Spark's
    output committer has written its ``_SUCCESS`` marker at job commit. Readers
    that go through :func:`read_latest_version` therefore see the previous
    version or the complete new one, never a partial write. A failed attempt
    leaves an incomplete folder that readers ignore and the next write skips.
    """
    spark = df.sparkSession
    taken = [int(n[len(_VERSION_PREFIX):]) for n in list_children(spark, base)
             if n.startswith(_VERSION_PREFIX) and n[len(_VERSION_PREFIX):].isdigit()]
    nxt = (max(taken) + 1) if taken else 1
    path = f"{base}/{_VERSION_PREFIX}{nxt:06d}"
    rows = write_parquet(df, path, partitions=partitions)
    return path, rows


def read_latest_version(spark: SparkSession, base: str, schema: T.StructType | None = None) -> DataFrame | None:
    path = latest_version_path(spark, base)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


# ---------------------------------------------------------------- run state

def read_state(spark: SparkSession, path: str) -> dict:
    text = read_small_text(spark, path)
    return json.loads(text) if text else {}


def write_state(spark: SparkSession, path: str, state: dict) -> None:
    write_small_text(spark, path, json.dumps(state, sort_keys=True))
