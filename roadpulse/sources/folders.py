"""Directory utilities built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Join ``parts`` onto ``base_path``, which may be a local path or a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and the fully qualified Hadoop path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the directory if it does not exist and return its fully qualified path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return hadoop_path.toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names directly under ``directory``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM: one Py4J call per entry is too slow for large directories.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    # The format is "{dir/a,dir/b}", so each name has one trailing delimiter to strip.
    return sorted(
        entry[:-1] for entry in listing.split(f"{hadoop_path.toString()}/")[1:]
    )


def input_files(df: DataFrame) -> list[str]:
    """Return the input file URIs of ``df``, including empty files, fetched from the JVM in a single call."""
    listing = df.sparkSession._jvm.org.apache.commons.lang3.ArrayUtils.toString(
        df._jdf.inputFiles()
    )[1:-1]
    # The format is "scheme:/a,scheme:/b". File names can contain commas but not slashes.
    scheme = re.escape(listing.partition("/")[0])
    return re.split(f",(?={scheme}/)", listing) if listing else []


def folder_bytes(spark: SparkSession, directory: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"Another writer has created {path}")
