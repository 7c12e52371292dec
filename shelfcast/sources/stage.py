"""Stage tables that hand results from one step of the pipeline to the next.

A stage table is a folder of immutable versions.  Each write lands in a new
``version=<stamp>`` sub-folder and then appends one line to the table's
``_versions`` log; readers take the newest logged version.  Publishing a new
version replaces the earlier one for every reader without deleting files,
and a writer that dies before logging leaves the previous version current.

The shared work folder comes from the session's ``spark.checkpoint.dir``,
which a cluster points at storage that every executor sees.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [T.StructField("version", T.StringType()), T.StructField("label", T.StringType())]
)


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; errors when unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return path.rstrip("/")


def new_version() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def publish(df: DataFrame, table_dir: str, label: str = "", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the newest version of the stage table and return it read back."""
    version = new_version()
    target = f"{table_dir}/version={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    spark = df.sparkSession
    spark.createDataFrame([(version, label)], _LOG_SCHEMA).coalesce(1).write.mode(
        "append"
    ).json(f"{table_dir}/_versions")
    return spark.read.parquet(target)


def latest_version(spark: SparkSession, table_dir: str, label: str | None = None) -> str | None:
    """Newest logged version of a stage table (optionally with a given label), or None."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).json(f"{table_dir}/_versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if label is not None:
        log = log.where(F.col("label") == label)
    row = log.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def read_latest(spark: SparkSession, table_dir: str, label: str | None = None) -> DataFrame | None:
    version = latest_version(spark, table_dir, label)
    if version is None:
        return None
    return spark.read.parquet(f"{table_dir}/version={version}")


def write_single_csv(df: DataFrame, folder: str) -> str:
    """Write one CSV file with a header and ``NA`` for nulls into a new folder.

    Only small published tables go through here: the single file is written by
    one task.
    """
    target = f"{folder.rstrip('/')}/version={new_version()}"
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(target)
    )
    return target
