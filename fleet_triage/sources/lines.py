"""Raw JSON Lines records from the snapshot collector: validation and typed rows.

A line is valid when its body, after trimming JSON white space, is exactly one
JSON object whose lower-case keys give ``id`` (a JSON integer within signed 64
bits), ``user``, ``host`` and ``command`` (strings), ``time`` (a JSON integer
within signed 32 bits) and, optionally, ``db``, ``state`` and ``info`` (string
or null). Keys match exactly, so the capitalised keys of ``SHOW PROCESSLIST``
(``Id``, ``User``) do not supply a field; other keys are ignored.

Parsing stays in the JVM: the body is parsed once into a Variant, and each
field's JSON type is read from it. The parser ignores what follows a complete
value, so the body is parsed as the first element of an array whose second is
the body's own hash: unless that comes back, the body was not one whole value.
Duplicate keys fail the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleet_triage.schema import SESSION_COLUMNS, SESSION_SCHEMA

LINE_SCHEMA = T.StructType(
    [
        T.StructField("server_id", T.StringType(), True),
        T.StructField("captured_at", T.TimestampNTZType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

INGESTED_COLUMNS = ["line_no"] + SESSION_COLUMNS
QUARANTINE_COLUMNS = ["line_no", "server_id", "captured_at", "received_at", "body", "reason"]

JSON_WHITESPACE = " \t\n\r"
"""The four white-space characters JSON allows around a value."""

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def _json_type(doc: Column, field: str) -> Column:
    """The JSON type name of ``field`` in the parsed object, NULL when the key is absent."""
    return F.schema_of_variant(F.variant_get(doc, f"$[0].{field}", "variant"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with its typed fields, a ``valid`` flag and a rejection ``reason``.

    ``reason`` is NULL for valid lines. Typed fields are NULL for invalid ones.
    """
    trimmed = F.btrim(lines["body"], F.lit(JSON_WHITESPACE))
    seal = F.md5(trimmed)
    doc = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(',"'), seal, F.lit('"]')))
    parsed = lines.select(
        *[lines[c] for c in LINE_SCHEMA.fieldNames()],
        trimmed.alias("_trimmed"),
        doc.alias("_doc"),
    )
    d = parsed["_doc"]
    t = {f: _json_type(d, f) for f in ("id", "user", "host", "command", "time", "db", "state", "info")}
    is_object = (
        d.isNotNull()
        & parsed["_trimmed"].startswith("{")
        & F.schema_of_variant(F.variant_get(d, "$[0]", "variant")).startswith("OBJECT")
        & (F.try_variant_get(d, "$[1]", "string") == F.md5(parsed["_trimmed"]))
    )
    time_value = F.variant_get(d, "$[0].time", "bigint")

    def optional_text(field: str) -> Column:
        return t[field].isNull() | t[field].isin("STRING", "VOID")

    reason = (
        F.when(parsed["body"].isNull() | (parsed["_trimmed"] == ""), F.lit("empty body"))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit("not a single JSON object"))
        .when(F.coalesce(t["id"], F.lit("")) != "BIGINT", F.lit("id missing or not a 64-bit integer"))
        .when(F.coalesce(t["user"], F.lit("")) != "STRING", F.lit("user missing or not a string"))
        .when(F.coalesce(t["host"], F.lit("")) != "STRING", F.lit("host missing or not a string"))
        .when(F.coalesce(t["command"], F.lit("")) != "STRING", F.lit("command missing or not a string"))
        .when((F.coalesce(t["time"], F.lit("")) != "BIGINT")
              | ~time_value.between(INT32_MIN, INT32_MAX),
              F.lit("time missing or not a 32-bit integer"))
        .when(~optional_text("db"), F.lit("db not a string or null"))
        .when(~optional_text("state"), F.lit("state not a string or null"))
        .when(~optional_text("info"), F.lit("info not a string or null"))
    )
    checked = parsed.withColumn("reason", reason)
    valid = checked["reason"].isNull()

    def field(name: str, sql_type: str) -> Column:
        return F.when(valid, F.variant_get(checked["_doc"], f"$[0].{name}", sql_type)).alias(name)

    return checked.select(
        *[checked[c] for c in LINE_SCHEMA.fieldNames()],
        valid.alias("valid"),
        checked["reason"],
        field("id", "bigint"),
        field("user", "string"),
        field("host", "string"),
        field("db", "string"),
        field("command", "string"),
        field("time", "int"),
        field("state", "string"),
        field("info", "string"),
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Typed session rows of the valid lines, one per distinct line (copies share line_no)."""
    return parsed.where(parsed["valid"]).select(*INGESTED_COLUMNS).distinct()


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """The invalid lines, once each, with their body byte for byte and a reason."""
    return parsed.where(~parsed["valid"]).select(*QUARANTINE_COLUMNS).distinct()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw collector lines stored as Parquet at ``path``, with the fixed line schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


OUTCOME_COLUMNS = INGESTED_COLUMNS + ["received_at", "body", "reason"]


def outcomes(parsed: DataFrame) -> DataFrame:
    """One row per distinct line, valid or not, ready to write partitioned by ``outcome``.

    Valid lines keep their typed columns and drop the raw body; invalid lines
    keep the body and reason. Writing both from one frame parses each line once.
    """
    outcome = F.when(parsed["valid"], F.lit("valid")).otherwise(F.lit("quarantined"))
    body = F.when(parsed["valid"], F.lit(None).cast("string")).otherwise(parsed["body"])
    return parsed.select(
        *[parsed[c] for c in INGESTED_COLUMNS], parsed["received_at"],
        body.alias("body"), parsed["reason"], outcome.alias("outcome"),
    ).distinct()


def write_outcomes(parsed: DataFrame, path: str) -> None:
    """Write session and quarantine rows of parsed lines to one table at ``path``."""
    outcomes(parsed).write.mode("errorifexists").partitionBy("outcome").parquet(path)


OUTCOME_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + list(SESSION_SCHEMA.fields)
    + [T.StructField("received_at", T.TimestampNTZType()), T.StructField("body", T.StringType()),
       T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())]
)


def read_ingested(spark: SparkSession, path: str, with_received_at: bool = False) -> DataFrame:
    """The session table written by ``write_outcomes``: valid lines as typed rows."""
    df = spark.read.schema(OUTCOME_SCHEMA).parquet(path)
    cols = INGESTED_COLUMNS + (["received_at"] if with_received_at else [])
    return df.where(df["outcome"] == "valid").select(*cols)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine table written by ``write_outcomes``: rejected lines with reasons."""
    df = spark.read.schema(OUTCOME_SCHEMA).parquet(path)
    return df.where(df["outcome"] == "quarantined").select(*QUARANTINE_COLUMNS)
