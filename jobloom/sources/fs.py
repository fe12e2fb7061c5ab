"""Small file-system actions through Hadoop's FileSystem API.

Paths may be local, HDFS or object-store URIs; the calls go through the
session's Hadoop configuration, so they behave the same on a laptop and a
cluster. Only metadata actions live here (exists, list, small text files); data
is always read and written by Spark itself.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file that appears whole, unless ``path`` exists.

    The text is written under a hidden name, which then gets its final name in
    a rename that never replaces a file. Of several writers exactly one gets True.
    """
    fs, target = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    fs.mkdirs(target.getParent())
    hidden = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    choices = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    try:
        context.rename(fs.makeQualified(hidden), fs.makeQualified(target),
                       spark.sparkContext._gateway.new_array(choices, 0))
    except Py4JJavaError as error:
        fs.delete(hidden, False)
        if fs.exists(target):
            return False
        raise error
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)
