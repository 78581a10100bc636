"""Path utilities built on the Hadoop FileSystem API, so they work on HDFS and object stores."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    return hadoop_path(spark, path)[1].toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, jvm_path = hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(jvm_path) or []]


def exists(spark: SparkSession, pattern: str) -> bool:
    fs, jvm_path = hadoop_path(spark, pattern)
    return bool(fs.globStatus(jvm_path))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.isFile(jvm_path)


def has_unrelated_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds anything besides Spark part files, partitions and markers."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.isDirectory(jvm_path):
        return fs.exists(jvm_path)
    output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter("{part-*,_*,.*,*=*}")
    return len(fs.listStatus(jvm_path, output_filter)) < len(fs.listStatus(jvm_path))


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Move a directory to an unused path on the same file system; return whether it succeeded."""
    source_fs, source_path = hadoop_path(spark, source)
    target_fs, target_path = hadoop_path(spark, target)
    if not source_fs.getUri().equals(target_fs.getUri()) or source_fs.exists(
        target_path
    ):
        return False
    try:
        return source_fs.mkdirs(target_path.getParent()) and source_fs.rename(
            source_path, target_path
        )
    except Py4JJavaError:
        # Renames can fail across mounts or encryption zones, even within one file system.
        return False


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise ``ValueError`` if the output path equals, contains or is inside the source path."""
    source_prefix, output_prefix = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (source, output)
    )
    if source_prefix.startswith(output_prefix) or output_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"The output {output} overlaps the source {source}")
