"""Small files and folder lists on any Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from orderlake.session import file_system


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, hidden files left out; none if it does not exist."""
    fs, folder = file_system(spark, path)
    if not fs.exists(folder):
        return []
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(folder))
    objects = gateway.new_array(jvm.Object, len(paths))
    jvm.System.arraycopy(paths, 0, objects, 0, len(paths))
    joined = jvm.org.apache.commons.lang3.StringUtils.join(objects, "\n")  # one call however many there are
    names = [p.rsplit("/", 1)[-1] for p in joined.split("\n")] if joined else []
    return [n for n in names if not n.startswith(".")]


def make_folder(spark: SparkSession, path: str) -> None:
    fs, folder = file_system(spark, path)
    fs.mkdirs(folder)


def read_text(spark: SparkSession, path: str) -> str:
    fs, file = file_system(spark, path)
    stream = fs.open(file)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that is there whole or not at all; an existing one stays and is an error."""
    folder, name = path.rsplit("/", 1)
    fs, target = file_system(spark, path)
    _, draft = file_system(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        fs.delete(draft, False)
        raise FileExistsError(path)
