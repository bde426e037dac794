"""Tables in the shared folder: plain Parquet writes and published versions.

A published table is a folder of versions plus a log of small pointer records,
each naming a version.  A new version is written completely before a new
record is added, records are created by an atomic rename under a name that
sorts after every earlier one, and readers take the newest record.  Nothing is
ever deleted, so readers see either the old or the new contents, and a failed
or unaudited build leaves the old ones current.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

POINTER = "_published"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: a temporary file, then a rename."""
    fs, p, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not move {tmp} to {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` and return it read back, which also cuts its lineage."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_version(root: str, table: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root}/{table}/v{stamp}_{uuid.uuid4().hex[:8]}"


def stage_version(df: DataFrame, root: str, table: str,
                  partition_by: Sequence[str] | None = None) -> tuple[str, DataFrame]:
    """Write a candidate version apart from the published one."""
    path = new_version(root, table)
    return path, write_parquet(df, path, partition_by=partition_by)


def publish(spark: SparkSession, root: str, table: str, version_path: str) -> None:
    """Make ``version_path`` the current version of ``table``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    write_text(spark, f"{root}/{table}/{POINTER}/{stamp}_{uuid.uuid4().hex[:8]}", version_path)


def current_path(spark: SparkSession, root: str, table: str) -> str | None:
    """The version named by the newest pointer record, if any."""
    fs, p, _ = _fs(spark, f"{root}/{table}/{POINTER}")
    if not fs.exists(p):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(p)
                   if not st.getPath().getName().endswith(".tmp"))
    return read_text(spark, f"{root}/{table}/{POINTER}/{names[-1]}") if names else None


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    path = current_path(spark, root, table)
    return spark.read.parquet(path) if path else None


def append_table(df: DataFrame, table: str, jdbc_url: str | None = None,
                 properties: dict | None = None, batch_size: int = 1000) -> None:
    """Append rows to a relational table: over JDBC in batches of
    ``batch_size`` when a URL is given, else to a catalog table, created on
    first write."""
    if jdbc_url:
        props = dict(properties or {})
        props.setdefault("batchsize", str(batch_size))
        df.write.mode("append").jdbc(jdbc_url, table, properties=props)
    else:
        df.write.mode("append").format("parquet").saveAsTable(table)


def materialize(df: DataFrame, layer: str, name: str, kind: str = "view",
                root: str | None = None) -> DataFrame:
    """Publish a model in its layer: a temporary view named ``<layer>_<name>``,
    or a rebuilt Parquet table under ``<root>/<layer>/<name>``."""
    if kind == "view":
        df.createOrReplaceTempView(f"{layer}_{name}")
        return df
    if kind == "table":
        if root is None:
            raise ValueError("a table needs a root folder")
        spark = df.sparkSession
        path, back = stage_version(df, f"{root}/{layer}", name)
        publish(spark, f"{root}/{layer}", name, path)
        return back
    raise ValueError(f"kind must be view or table, not {kind!r}")


def folders(spark: SparkSession, path: str) -> list[str]:
    """The folders right below a path."""
    fs, p, _ = _fs(spark, path)
    return [str(status.getPath().toString()) for status in fs.listStatus(p) if status.isDirectory()]


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())
