"""Table sinks: every write goes to a new folder, never over an input or a filled folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_empty_target(spark: SparkSession, path: str) -> bool:
    """True when ``path`` does not exist or is an empty folder."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return True
    return fs.getFileStatus(p).isDirectory() and len(fs.listStatus(p)) == 0


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` was committed: Spark leaves its success mark last."""
    fs, p = _fs_path(spark, f"{path}/_SUCCESS")
    return fs.exists(p)


def write_new(df: DataFrame, path: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` to ``path`` if it is new or an empty folder; refuse anything else.

    Nothing is deleted: an existing empty folder receives the new files.
    """
    spark = df.sparkSession
    if not is_empty_target(spark, path):
        raise FileExistsError(f"refusing to write into non-empty target {path}")
    fs, p = _fs_path(spark, path)
    mode = "append" if fs.exists(p) else "errorifexists"
    df.write.mode(mode).options(**options).format(fmt).save(path)
    return path


def export_documents(df: DataFrame, path: str) -> str:
    """Write one JSON document per row, keeping null fields as explicit nulls."""
    return write_new(df, path, fmt="json", ignoreNullFields="false")


def write_outputs(out: str, outputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write each output to its own new folder ``out/<name>`` and return them as read back."""
    return {
        name: df.sparkSession.read.schema(df.schema).parquet(write_new(df, f"{out}/{name}")) for name, df in outputs.items()
    }
