"""Filesystem operations that Spark's readers and writers do not provide. None of them deletes data."""

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    filesystem, path = get_hadoop_filesystem(spark, folder)
    if not filesystem.exists(path):
        return []
    # Join the paths in the JVM to fetch them in one Py4J call instead of three per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    names = (line.rpartition("/")[2] for line in listing.splitlines())
    return sorted(name for name in names if not is_hidden(name))


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip files with this name."""
    return name.startswith((".", "_"))


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = get_hadoop_filesystem(spark, location)
    return filesystem.exists(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, path = get_hadoop_filesystem(spark, location)
    return filesystem.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    filesystem, path = get_hadoop_filesystem(spark, folder)
    filesystem.mkdirs(path)


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, path = get_hadoop_filesystem(spark, file)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, file: str) -> str:
    filesystem, path = get_hadoop_filesystem(spark, file)
    with closing(filesystem.open(path)) as stream:
        return stream.readAllBytes().decode()


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Rename a staged file or folder to ``target``, which must not already exist."""
    filesystem, path = get_hadoop_filesystem(spark, target)
    if filesystem.exists(path):
        raise FileExistsError(target)
    filesystem.mkdirs(path.getParent())
    if not filesystem.rename(get_hadoop_filesystem(spark, staged)[1], path):
        raise OSError(f"Could not rename {staged} to {target}.")


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, so tasks resolve the location the same way Spark does."""
    filesystem, path = get_hadoop_filesystem(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def get_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a URI from ``qualify_uri``, for Python code running on executors."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def get_hadoop_filesystem(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop filesystem and path for a location, using Spark's Hadoop configuration."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
