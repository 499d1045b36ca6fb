"""A copy of the session archive that may leave the operations team."""

from __future__ import annotations

import hmac

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleet_triage.functions.statements import statement_digest
from fleet_triage.functions.text import normalized

PSEUDONYM_DIGITS = 32


def client_machine(host: Column) -> Column:
    """The client's address without its port: all before the last ``:``, or all of it."""
    return F.when(F.contains(host, F.lit(":")), F.regexp_replace(host, r":[^:]*\z", "")).otherwise(host)


def pseudonymizer(secret: bytes, purpose: str):
    """A column function that replaces each text by a keyed hash of it.

    Equal texts get equal pseudonyms, in later runs too; without the secret they
    can be neither reversed nor recomputed from a guess. ``purpose`` keeps the
    pseudonyms of different columns apart.

    The hash is not built from Spark's own functions because their arguments
    are part of the query plan: the secret would be readable in plans, logs and
    the event log. Here it travels only inside the serialised function. Each
    distinct text of a batch is hashed once.
    """

    @F.arrow_udf(T.StringType())
    def pseudonym(texts: pa.Array) -> pa.Array:
        coded = pc.dictionary_encode(texts)
        names = [hmac.new(secret, f"{purpose}:{text}".encode(), "sha256").hexdigest()[:PSEUDONYM_DIGITS]
                 for text in coded.dictionary.to_pylist()]
        return pa.array(names, pa.string()).take(coded.indices)

    return pseudonym


def masked_sessions(df: DataFrame, secret: bytes) -> DataFrame:
    """Distinct session rows without statement literals, account names and client addresses.

    ``query`` is the statement's digest; ``account`` and ``client`` are keyed
    pseudonyms of the account (by default matching) and the client machine.
    Copies are removed after masking, so no original value is ever shuffled.
    """
    if not secret:
        raise ValueError("a masked archive needs a secret that is not empty")
    account, client = pseudonymizer(secret, "account"), pseudonymizer(secret, "client")
    return df.select(
        df["server_id"], df["captured_at"], df["id"], account(normalized(df["user"])).alias("account"),
        client(client_machine(df["host"])).alias("client"), df["db"], df["command"], df["time"], df["state"],
        statement_digest(df["info"]).alias("query")).distinct()
