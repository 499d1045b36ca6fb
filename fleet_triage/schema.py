"""The process-list session table: its fixed schema and column groups.

A row is one session on one server at the moment a snapshot was taken. The
snapshot itself is named by ``KEY`` (server and capture time); a session row is
named by ``KEY`` plus the connection ``id``.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["server_id", "captured_at"]
"""Names one snapshot: the server it came from and when it was taken."""

ROW_KEY = KEY + ["id"]
"""Names one session row. Connection ids repeat across servers and restarts."""

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("server_id", T.StringType(), True),
        T.StructField("captured_at", T.TimestampNTZType(), True),
        T.StructField("id", T.LongType(), True),
        T.StructField("user", T.StringType(), True),
        T.StructField("host", T.StringType(), True),
        T.StructField("db", T.StringType(), True),
        T.StructField("command", T.StringType(), True),
        T.StructField("time", T.IntegerType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("info", T.StringType(), True),
    ]
)

SESSION_COLUMNS = [f.name for f in SESSION_SCHEMA.fields]

NEVER_NULL = ["server_id", "captured_at", "id", "user", "host", "command", "time"]
"""Columns a valid snapshot row always fills; only db, state and info may be null."""

ACTIVITY_COLUMNS = KEY + ["kill_cmd", "id", "running_seconds", "state", "query"]
IDLE_COLUMNS = KEY + ["kill_cmd", "id", "user", "running_seconds"]

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
