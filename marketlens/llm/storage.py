"""Intermediate tables that several later steps read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from marketlens.session import output_path

BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "16m"


def saved(df: DataFrame, name: str, row_group_bytes: int = 128 << 20) -> DataFrame:
    """``df`` written once as a Parquet table in the session's shared folder, and read back.

    A lost executor then costs a read and not the steps behind the table.  The folder is new
    for each call and stays, since the returned frame reads it whenever it is used.  Python
    tasks meanwhile get their rows in smaller batches than by default: rows with two texts would
    take much memory on both sides.  A reader may hold a whole row group of rows with long values:
    give these a smaller ``row_group_bytes``.
    """
    path = output_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    conf = df.sparkSession.conf
    before = conf.get(BATCH_SETTING)
    conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        df.write.option("compression", "zstd").option("parquet.block.size", row_group_bytes).parquet(path)
    finally:
        conf.set(BATCH_SETTING, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
