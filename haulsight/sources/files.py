"""File system operations that Spark's reader and writer do not provide.

These use the Hadoop FileSystem API, so they accept any path Spark does. They handle no table data.
"""

import re
import uuid
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HIDDEN = ("_", ".")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, excluding those Spark treats as hidden."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(_HIDDEN))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or the total size of a directory's contents."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def literal_path(uri: str) -> str:
    """Decode a URI and escape glob characters so that Spark reads only that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a fully qualified URI that PyArrow can open on an executor."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return re.sub("^s3a:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString())


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(text.encode())
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a text file written by ``write_text_atomic``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Cannot rename {source} to {target}")
