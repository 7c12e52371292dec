"""Intermediate tables in the shared folder: a lost executor re-reads them instead of recomputing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from shelfcast.sources.stage import work_dir


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet table under ``spark.checkpoint.dir`` and return it read back."""
    path = f"{work_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
