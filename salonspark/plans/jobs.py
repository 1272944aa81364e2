"""Jobs that read exports or batches and write tables: the full report run, the summary straight
from the CSV exports, the month-partitioned archive, validation with a quarantine, the keyed
upsert of corrected sessions and the incremental refresh of the stored monthly summary.

Every write replaces its target (or only the partitions it recomputes), so a job that is run again
after a failure converges to the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salonspark.functions.dates import month_key, strict_day
from salonspark.operators.joins import PRICE_LIST_BROADCAST_ROWS, bounded_broadcast
from salonspark.plans import daily, monthly, presentation, rankings, summary
from salonspark.sources.exports import read_exports
from salonspark.tables import SESSIONS_SCHEMA, SalonTables

# ---------------------------------------------------------------------------------------------
# Full report run


def stage_tables(spark: SparkSession, t: SalonTables, folder: str) -> SalonTables:
    """Writes the tables once as Parquet under `folder` and returns them read back.

    Decoding and parsing text exports happens once; every report then scans columnar files with
    pruning and pushdown instead of re-parsing the exports.
    """
    staged = {}
    for name in ("sessions", "procedures", "clients", "claims"):
        df = getattr(t, name)
        if df is None:
            staged[name] = None
            continue
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        staged[name] = spark.read.parquet(path)
    return SalonTables(**staged)


# The reports of a full run, in the order they are written.  The presentation tables are built
# from the stored monthly summary.
SUMMARY_REPORTS: list[tuple[str, Callable[[DataFrame], DataFrame]]] = [
    ("dashboard_series", presentation.dashboard_series),
    ("monthly_digest", presentation.monthly_digest),
    ("highlights", presentation.highlights),
]
TABLE_REPORTS: list[tuple[str, Callable[[SalonTables], DataFrame]]] = [
    ("daily_client_revenue", daily.daily_client_revenue),
    ("daily_total_revenue", daily.daily_total_revenue),
    ("monthly_analysis", monthly.monthly_analysis),
    ("top_procedure_monthly", rankings.top_procedure_monthly),
    ("top_client_monthly", rankings.top_client_monthly),
    ("work_time_analysis", monthly.work_time_analysis),
    ("monthly_summary", summary.monthly_summary),
]


def write_report(df: DataFrame, path: str) -> int:
    """Replaces the table at `path` with `df` and returns its row count, read from what was written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def salon_report_run(spark: SparkSession, exports_folder: str, output_folder: str) -> DataFrame:
    """Loads the four exports, writes every report as its own Parquet table, returns (output, rows).

    The exports are decoded once into `<output_folder>/_staged`; claims are loaded (with inferred
    types) and staged but feed no report.  Each report replaces its previous table.
    """
    out = output_folder.rstrip("/")
    t = stage_tables(spark, read_exports(spark, exports_folder, with_claims=True), f"{out}/_staged")
    counts = [(name, write_report(build(t), f"{out}/{name}")) for name, build in TABLE_REPORTS]
    stored_summary = spark.read.parquet(f"{out}/monthly_summary")
    counts += [(name, write_report(build(stored_summary), f"{out}/{name}")) for name, build in SUMMARY_REPORTS]
    return spark.createDataFrame(counts, "output string, rows bigint")


def monthly_summary_from_exports(spark: SparkSession, exports_folder: str, output_path: str) -> DataFrame:
    """The monthly summary computed from the sessions, price-list and client exports, written to
    `output_path` and returned as read from there."""
    t = read_exports(spark, exports_folder, with_claims=False)
    summary.monthly_summary(t).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path).orderBy(F.col("month_year").asc_nulls_first())


# ---------------------------------------------------------------------------------------------
# Month-partitioned archive

UNPARSED_PARTITION = "unparsed"
ARCHIVE_SCHEMA = T.StructType([*SESSIONS_SCHEMA.fields, T.StructField("partition", T.StringType())])


def archive_partition(date) -> F.Column:
    """The archive partition of a date text: its month key when that reads `MM.YYYY`, else 'unparsed'."""
    key = month_key(date)
    return F.when(key.rlike(r"^\d{2}\.\d{4}$"), key).otherwise(F.lit(UNPARSED_PARTITION))


def write_monthly_archive(sessions: DataFrame, folder: str) -> None:
    """Writes every session row unchanged into `folder`, partitioned by month key, replacing it.

    Rebalancing gathers each month's rows and lets adaptive execution split a large month over as many
    writers as its size needs.
    """
    with_key = sessions.withColumn("partition", archive_partition("date"))
    (
        with_key.hint("rebalance", F.col("partition"))
        .write.mode("overwrite")
        .partitionBy("partition")
        .parquet(folder)
    )


def read_monthly_archive(spark: SparkSession, folder: str, months: list[str] | None = None) -> DataFrame:
    """The archive read back (partition keys stay text), optionally only the given partitions."""
    df = spark.read.schema(ARCHIVE_SCHEMA).parquet(folder)
    return df.filter(F.col("partition").isin(*months)) if months is not None else df


def archive_partition_stats(archive: DataFrame) -> DataFrame:
    """One row per archive partition: rows and the range of entry times."""
    return (
        archive.groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("recorded_at").alias("min_recorded_at"),
            F.max("recorded_at").alias("max_recorded_at"),
        )
        .orderBy("partition")
    )


def sessions_monthly_archive(spark: SparkSession, sessions: DataFrame, folder: str) -> DataFrame:
    """Writes the archive and returns its per-partition statistics read from what was written."""
    write_monthly_archive(sessions, folder)
    return archive_partition_stats(read_monthly_archive(spark, folder))


# ---------------------------------------------------------------------------------------------
# Validation with quarantine

# Reasons a session row is rejected, in the order they are checked.
REJECT_REASONS = [
    "null_session_id",
    "null_client_id",
    "null_procedure_id",
    "bad_date",
    "unknown_client",
    "unknown_procedure",
    "duplicate",
]


def validate_sessions(t: SalonTables) -> DataFrame:
    """Every session row with the first reason it is rejected for, or null when it is valid.

    Exact copies are counted before anything else and written out again at the end, so they need no row id and the
    result depends on the rows alone. Of copies that pass every other check, one is valid. The joins come after the
    counting: a busy client's rows are then spread anew, and adaptive execution can split them.
    """
    cols = SESSIONS_SCHEMA.names
    card_ids = t.clients.select("client_id").distinct().withColumn("card_found", F.lit(True))
    proc_ids = t.procedures.select("procedure_id").distinct().withColumn("procedure_found", F.lit(True))
    counted = t.sessions.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    rows = counted.join(bounded_broadcast(proc_ids, PRICE_LIST_BROADCAST_ROWS), "procedure_id", "left").join(
        card_ids, "client_id", "left"
    )
    reason = (
        F.when(F.col("session_id").isNull(), "null_session_id")
        .when(F.col("client_id").isNull(), "null_client_id")
        .when(F.col("procedure_id").isNull(), "null_procedure_id")
        .when(strict_day("date").isNull(), "bad_date")
        .when(F.col("card_found").isNull(), "unknown_client")
        .when(F.col("procedure_found").isNull(), "unknown_procedure")
        .when(F.col("copy") > 1, "duplicate")
    )
    copies = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    return rows.select("*", copies).select(*cols, reason.alias("reason"))


def write_validated_sessions(labelled: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Writes valid rows (without the reason) to `clean_path`; rejected rows and the row count of each reason
    go to `rows` and `reason_counts` under `quarantine_path`.

    The labelled rows are written once to the quarantine layout and split from there, so the
    validation itself runs a single time.
    """
    staged = f"{quarantine_path}/_labelled"
    labelled.write.mode("overwrite").parquet(staged)
    stored = labelled.sparkSession.read.parquet(staged)
    stored.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    stored.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{quarantine_path}/rows")
    reason_counts(stored).write.mode("overwrite").parquet(f"{quarantine_path}/reason_counts")


def read_validated_sessions(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The labelled rows written by `write_validated_sessions`."""
    return spark.read.parquet(f"{quarantine_path}/_labelled")


def reason_counts(labelled: DataFrame) -> DataFrame:
    """Rows per reason (null reason = valid)."""
    return labelled.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col("reason").asc_nulls_first())


# ---------------------------------------------------------------------------------------------
# Keyed upsert of sessions


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per session_id: greatest recorded_at, then greatest procedure_id (nulls lowest).

    Rows still tied differ only in date or client; the greatest date text, then client id (nulls
    lowest) wins, so the choice never depends on the order batches arrive in.
    """
    order = [
        F.col("recorded_at").desc_nulls_last(),
        F.col("procedure_id").desc_nulls_last(),
        F.col("date").desc_nulls_last(),
        F.col("client_id").desc_nulls_last(),
    ]
    w = Window.partitionBy("session_id").orderBy(*order)
    return rows.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") == 1).drop("_pos")


# Session ids in one folder of the keyed table.
IDS_PER_RANGE = 10_000_000

# `settled` tells rows written when their range was last merged from those added since.
KEYED_SCHEMA = T.StructType(
    [*SESSIONS_SCHEMA.fields, T.StructField("settled", T.BooleanType()), T.StructField("id_range", T.LongType())]
)


def merge_sessions_batch(
    spark: SparkSession, batch: DataFrame, table: str, reject_path: str, ids_per_range: int = IDS_PER_RANGE
) -> None:
    """Merges a batch of session rows into the keyed table at `table`, which is made if missing.

    The table is partitioned by ranges of session_id, and only the ranges that the batch reaches change.
    A range is merged into one row per session once its added rows are as many as those it had when it was
    last merged; until then new versions are added to it, and readers take the latest.  So each row is
    rewritten a few times only, however many batches follow.  Rows without session_id replace the content of
    `reject_path`, which belongs to this batch.  Merging a batch again changes no session.
    Ranges are swapped one by one at the end: keep a copy of the table if the driver may be lost then.
    Every merge into a table must use the same `ids_per_range`.
    """
    batch = batch.select(*SESSIONS_SCHEMA.names).persist()
    try:
        batch.filter(F.col("session_id").isNull()).write.mode("overwrite").parquet(reject_path)
        id_range = F.floor(F.col("session_id") / ids_per_range).cast("bigint")
        incoming = batch.filter(F.col("session_id").isNotNull()).withColumn("id_range", id_range)
        added = {r["id_range"]: r["count"] for r in incoming.groupBy("id_range").count().collect()}
        spark.createDataFrame([], KEYED_SCHEMA).write.mode("ignore").partitionBy("id_range").parquet(table)
        stored = spark.read.schema(KEYED_SCHEMA).parquet(table).filter(F.col("id_range").isin(list(added)))
        growth = F.count_if(~F.col("settled")) - F.count_if("settled")
        grown = {r["id_range"]: r["growth"] for r in stored.groupBy("id_range").agg(growth.alias("growth")).collect()}
        due = [r for r, rows in added.items() if grown.get(r, 0) + rows >= 0]
        if len(due) < len(added):
            later = incoming.filter(~F.col("id_range").isin(due))
            _write_ranges(latest_versions(later).withColumn("settled", F.lit(False)), table, "append")
        if due:
            rows = stored.drop("settled").unionByName(incoming).filter(F.col("id_range").isin(due))
            _write_ranges(latest_versions(rows).withColumn("settled", F.lit(True)), table, "overwrite")
    finally:
        batch.unpersist()


def _write_ranges(rows: DataFrame, table: str, mode: str) -> None:
    """Adds rows to their id ranges (`append`) or replaces those ranges (`overwrite`)."""
    (
        rows.hint("rebalance", F.col("id_range"))
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("id_range")
        .parquet(table)
    )


def read_keyed_sessions(spark: SparkSession, table: str) -> DataFrame:
    """The current version of every session."""
    return latest_versions(spark.read.schema(KEYED_SCHEMA).parquet(table).select(*SESSIONS_SCHEMA.names))


# ---------------------------------------------------------------------------------------------
# Incremental refresh of the stored monthly summary

STORE_SCHEMA = T.StructType(
    [*SESSIONS_SCHEMA.fields, T.StructField("month_year", T.StringType()), T.StructField("batch_id", T.LongType())]
)


def stored_month(month: F.Column) -> F.Column:
    """A month key as a folder name can hold it: an empty key (of a very short date text) stays apart from null."""
    return F.concat(F.lit("m"), month)


def month_folder(month: F.Column) -> F.Column:
    """The folder that holds the session rows of a month key.

    Keys that do not read `MM.YYYY`, null among them, come from oddly written dates: they are many, with few rows
    each, and share one folder.
    """
    return F.when(month.rlike(r"^\d{2}\.\d{4}$"), stored_month(month)).otherwise(F.lit(UNPARSED_PARTITION))


def append_to_month_store(batch: DataFrame, store: str, batch_id: int) -> None:
    """Adds a batch of session rows to a store partitioned by (month_year, batch_id).

    Writing again with the same batch id replaces only that batch's partitions, so a replayed batch
    never doubles rows.
    """
    rows = batch.select(*SESSIONS_SCHEMA.names).withColumn("month_year", month_folder(month_key("date")))
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .hint("rebalance", F.col("month_year"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month_year", "batch_id")
        .parquet(store)
    )


def read_month_store(spark: SparkSession, store: str, months: list | None = None) -> DataFrame:
    """Session rows of the store, only the given month keys when `months` is given (null allowed)."""
    df = spark.read.schema(STORE_SCHEMA).parquet(store)
    key = month_key("date")
    if months is not None:
        known = [m for m in months if m is not None]
        folders = [*(f"m{m}" for m in known), UNPARSED_PARTITION]
        wanted = F.coalesce(key.isin(known), F.lit(None in months))
        df = df.filter((F.col("month_year").isin(folders) | F.col("month_year").isNull()) & wanted)
    return df.withColumn("month_year", key)


def touched_months(batch: DataFrame) -> list:
    """The distinct month keys of a batch (a short list: one per month the batch reaches)."""
    return [r[0] for r in batch.select(month_key("date")).distinct().collect()]


SUMMARY_SCHEMA_COLUMNS = summary.SUMMARY_COLUMNS


def refresh_summary_months(
    spark: SparkSession,
    store: str,
    procedures: DataFrame,
    clients: DataFrame,
    summary_path: str,
    months: list,
) -> None:
    """Recomputes the monthly summary of the given months from the store and overwrites only their
    partitions of the stored summary; every summary figure depends on its own month only."""
    if not months:
        return
    sessions = read_month_store(spark, store, months).select(*SESSIONS_SCHEMA.names)
    rows = summary.monthly_summary(SalonTables(sessions, procedures, clients))
    (
        rows.withColumn("month_partition", stored_month(F.col("month_year")))
        .repartition(spark.sparkContext.defaultParallelism, "month_partition")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month_partition")
        .parquet(summary_path)
    )


def read_stored_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """The stored monthly summary in month-text order."""
    return (
        spark.read.parquet(summary_path)
        .select(*SUMMARY_SCHEMA_COLUMNS)
        .orderBy(F.col("month_year").asc_nulls_first())
    )


def refresh_with_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    store: str,
    procedures: DataFrame,
    clients: DataFrame,
    summary_path: str,
) -> list:
    """Adds a batch to the store and refreshes the summary months it touches; returns those months."""
    months = touched_months(batch)
    append_to_month_store(batch, store, batch_id)
    refresh_summary_months(spark, store, procedures, clients, summary_path, months)
    return months


def merge_batches(
    spark: SparkSession, batches, table: str, reject_path: str, ids_per_range: int = IDS_PER_RANGE
) -> DataFrame:
    """Merges batches one at a time into the keyed sessions table and returns it; each batch has its
    own folder of rejected rows under `reject_path`."""
    for number, batch in enumerate(batches, start=1):
        merge_sessions_batch(spark, batch, table, f"{reject_path}/batch={number}", ids_per_range)
    return read_keyed_sessions(spark, table)
