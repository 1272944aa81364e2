"""Reading the salon tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salonspark.tables import SalonTables

TABLE_FILES = {
    "sessions": "sessions.parquet",
    "procedures": "procedures.parquet",
    "clients": "client_cards.parquet",
    "claims": "claims.parquet",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, by its file stem (sessions, procedures, client_cards, claims)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, with_claims: bool = True) -> SalonTables:
    """The bundle of salon tables stored as `<name>.parquet` files in one folder."""
    base = folder.rstrip("/")
    read = lambda file: spark.read.parquet(f"{base}/{file}")
    return SalonTables(
        sessions=read(TABLE_FILES["sessions"]),
        procedures=read(TABLE_FILES["procedures"]),
        clients=read(TABLE_FILES["clients"]),
        claims=read(TABLE_FILES["claims"]) if with_claims else None,
    )
