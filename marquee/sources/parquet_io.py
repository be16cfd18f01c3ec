"""The Parquet sink and scan of the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Codec of intermediate tables a job writes and reads back itself; final
# tables use the caller's codec (gzip by default).
INTERMEDIATE_COMPRESSION = "zstd"


class ParquetWriteError(RuntimeError):
    """A table could not be written; the message names the target folder."""


def _is_table_entry(name: str) -> bool:
    """Whether a folder entry is something a Spark Parquet write leaves behind."""
    return (name.startswith(("part-", "_", ".")) or "=" in name)


def check_replaceable(df: DataFrame, path: str) -> None:
    """Refuse to replace ``path`` unless it is missing, empty or an earlier Parquet table.

    Overwriting deletes the folder's contents, so a path that holds a plain
    file or anything a Parquet write would not leave is never touched.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return
    if not fs.getFileStatus(p).isDirectory():
        raise ParquetWriteError(f"Parquet write refused for {path}: it is a file, not a table folder")
    foreign = [st.getPath().getName() for st in fs.listStatus(p) if not _is_table_entry(st.getPath().getName())]
    if foreign:
        raise ParquetWriteError(f"Parquet write refused for folder {path}: it holds entries a table write "
                                f"would not leave, such as {sorted(foreign)[:3]}")


def write_parquet_safe(df: DataFrame, path: str, compression: str = "gzip",
                       partition_by: list[str] | None = None, replace_written_partitions: bool = False) -> None:
    """Replace the contents of ``path`` with ``df`` as compressed Parquet.

    Only a missing or empty folder, or one holding an earlier Parquet write,
    is replaced (see :func:`check_replaceable`). Spark commits the job only
    when every task succeeded, so a failure leaves no partial result marked
    as complete. Any failure is re-raised as :class:`ParquetWriteError`
    naming the folder. With ``replace_written_partitions`` only the
    partitions ``df`` holds are replaced and the others are kept.
    """
    check_replaceable(df, path)
    try:
        writer = df.write.mode("overwrite").option("compression", compression)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if replace_written_partitions:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path)
    except Exception as exc:
        raise ParquetWriteError(f"Parquet write failed for folder {path}: {exc}") from exc


def read_parquet(spark: SparkSession, path: str | list[str], schema: str | None = None) -> DataFrame:
    """Read a stored table (one folder or several); the schema comes from the files unless given."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.parquet(*paths)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def committed_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` whose write job committed (``_SUCCESS`` present)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(p):
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(status.getPath().getName())
    return sorted(names)
