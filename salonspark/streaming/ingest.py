"""Exactly-once ingestion of session export files dropped into a landing folder.

A file stream source lists the landing folder and remembers, in its checkpoint, which files it
has taken; the Parquet file sink commits each micro-batch atomically in its own log.  Stopping
the job at any moment and starting it again therefore neither loses nor repeats a file, and a
file already committed is never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salonspark.tables import SESSIONS_SCHEMA


# Spark skips files that are this much older than the newest one it has seen. Exports may arrive in any order, so
# the age lies beyond that of any file.
MAX_FILE_AGE = "36500d"


def ingest_session_files(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 100,
    file_format: str = "parquet",
    trigger_once: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Appends the rows of every new export file in `landing` to the table at `target`, with
    `source_file`, the file's name without extension."""
    files = (
        spark.readStream.schema(SESSIONS_SCHEMA)
        .format(file_format)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .load(landing)
    )
    rows = files.select(
        *SESSIONS_SCHEMA.names,
        F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1).alias("source_file"),
    )
    writer = rows.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested table, reading only files the sink has committed."""
    return spark.read.parquet(target)
