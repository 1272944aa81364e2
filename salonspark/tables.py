"""The table bundle every report takes, and the column layout of the four salon tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("procedure_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

PROCEDURES_SCHEMA = T.StructType(
    [
        T.StructField("procedure_id", T.LongType()),
        T.StructField("type_procedure", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("duration", T.LongType()),
    ]
)

CLIENTS_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("client_name", T.StringType()),
    ]
)

CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("procedure_id", T.LongType()),
        T.StructField("requested_date", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)


@dataclass(frozen=True)
class SalonTables:
    """The salon's tables as DataFrames.

    sessions:   one row per procedure performed (the fact table).
    procedures: the price list; several ids may share one service label.
    clients:    client cards; several cards may share one name.
    claims:     booking requests; optional, only the booking reports use them.
    """

    sessions: DataFrame
    procedures: DataFrame
    clients: DataFrame
    claims: DataFrame | None = None

    def with_sessions(self, sessions: DataFrame) -> "SalonTables":
        return SalonTables(sessions, self.procedures, self.clients, self.claims)
