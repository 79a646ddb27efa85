"""Helpers for any Hadoop-compatible file system that Spark can access."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def first_line(spark: SparkSession, encoding: str, uri: str) -> tuple[str, str | None]:
    """Return a file's path as scans report it and its first line (None if empty). Supports compressed files."""
    java = spark._jvm.java
    hadoop_conf = spark._jsc.hadoopConfiguration()
    fs, hadoop_path = resolve_hadoop_path(
        spark, spark._jvm.org.apache.hadoop.fs.Path(java.net.URI(uri)).toString()
    )
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        hadoop_conf
    ).getCodec(hadoop_path)
    stream = (
        fs.open(hadoop_path)
        if codec is None
        else codec.createInputStream(fs.open(hadoop_path))
    )
    with closing(stream):
        line = java.io.BufferedReader(
            java.io.InputStreamReader(stream, encoding)
        ).readLine()
    return hadoop_path.toUri().toString(), line and line.removeprefix("\ufeff")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which is atomic on every storage backend."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def read_partitions(
    spark: SparkSession, root: str, folders: list[str], schema: str
) -> DataFrame:
    """Read only the given partition ``folders`` of the Parquet table at ``root``, which need not exist."""
    reader = spark.read.schema(schema)
    return (reader.option("basePath", root) if folders else reader).parquet(*folders)
