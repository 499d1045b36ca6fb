"""Per-key outputs that a stream rewrites batch by batch, as committed versions.

Some stream outputs cannot simply grow by appending: a snapshot's kill script
or a server's current sessions change when late rows arrive, and the new
content replaces the old. Each micro-batch therefore writes the whole new
content of every key it changed as one version, under
``<root>/data/batch=<id>/attempt=<uuid>/<key folders>/``, and afterwards
records a commit in ``<root>/commits/batch-<id>-<uuid>/``. Readers take, for every key, the
version of the highest committed batch and ignore uncommitted attempts.

Every ``full_every`` batches a writer may record a *full* version, holding
the whole current content of every key rather than the changed keys only.
Readers then read only versions from the newest committed full version on
(``batch`` is a partition column, so older folders are pruned), which keeps
the cost of reading the current content bounded as a stream runs for months.

A micro-batch that Spark replays after a failure is skipped when its commit
exists. When an earlier attempt crashed mid-write, the replay writes a new
attempt that its commit then names, so the half-written attempt is never read.
Nothing is overwritten or deleted, and every write is a plain Spark append of
new folders, which works on any file system the cluster shares.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleet_triage.operators.joins import bounded_broadcast

COMMIT_SCHEMA = T.StructType(
    [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType()),
     T.StructField("full", T.BooleanType()), T.StructField("query", T.StringType())]
)
VERSION_FIELDS = [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())]


def data_dir(root: str) -> str:
    return f"{root.rstrip('/')}/data"


def commits_dir(root: str) -> str:
    return f"{root.rstrip('/')}/commits"


def committed(spark: SparkSession, root: str) -> DataFrame:
    """(batch, attempt, full) of every committed version; empty before the first commit."""
    try:
        return (spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                .json(commits_dir(root)))
    except AnalysisException as error:
        _require_missing(error)
        return spark.createDataFrame([], COMMIT_SCHEMA)


def commit_dir(root: str, batch_id: int, attempt: str = "*") -> str:
    return f"{commits_dir(root)}/batch-{int(batch_id)}-{attempt}"


def _require_missing(error: AnalysisException) -> None:
    """Pass over a path that does not exist yet; any other error must not look like an empty output."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def is_committed(spark: SparkSession, root: str, batch_id: int, query: str | None = None) -> bool:
    """Whether ``batch_id`` has a commit; reads only that batch's commit folders.

    A commit by another streaming query than ``query`` raises: a new checkpoint
    numbers its batches from 0 again, and skipping them would lose their rows.

    A commit folder left empty by a crash during the commit write holds no
    record, so it does not count.
    """
    try:
        done = spark.read.schema(COMMIT_SCHEMA).json(commit_dir(root, batch_id))
    except AnalysisException as error:
        _require_missing(error)
        return False
    owners = {r["query"] for r in done.select("query").distinct().collect()}
    if query and owners - {query, None}:
        raise RuntimeError(f"{root} was written by a stream with another checkpoint; "
                           "continue with that checkpoint or choose a new output folder")
    return bool(owners)


def new_attempt() -> str:
    return uuid.uuid4().hex


def version_dir(root: str, batch_id: int, attempt: str) -> str:
    """The new folder that one attempt of one micro-batch writes its version into."""
    return f"{data_dir(root)}/batch={int(batch_id)}/attempt={attempt}"


def commit(spark: SparkSession, root: str, batch_id: int, attempt: str, full: bool = False,
           query: str | None = None) -> None:
    """Record that ``attempt`` of ``batch_id`` is complete, in a folder of its own.

    ``full`` marks a version that holds the whole current content.
    """
    record = spark.createDataFrame([(int(batch_id), attempt, bool(full), query)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(commit_dir(root, batch_id, attempt))


def base_batch(spark: SparkSession, root: str) -> int | None:
    """The newest committed full version's batch, or None when there is none.

    An aggregate over the commit records, which are one narrow row per batch;
    only the single result reaches the driver.
    """
    done = committed(spark, root)
    return done.where(F.coalesce(done["full"], F.lit(False))).agg(F.max("batch")).first()[0]


def latest_versions(spark: SparkSession, stored: DataFrame, root: str, key_cols: list[str]) -> DataFrame:
    """Rows of ``stored`` (read from ``data_dir(root)``) in each key's latest committed version.

    The newest committed batch per key is found from the narrow key and batch
    columns with map-side partial aggregation, and is broadcast behind a size
    check, so a key with a large version is read by many tasks, not gathered
    into one. ``batch`` is a partition column, so the join also lets Spark skip
    the folders of older versions. Versions older than the newest full one
    are never read.
    """
    done = committed(spark, root)
    base = base_batch(spark, root)
    if base is not None:
        stored = stored.where(stored["batch"] >= F.lit(base))
        done = done.where(done["batch"] >= F.lit(base))
    done = bounded_broadcast(done.select("batch", "attempt"))
    rows = stored.join(done, on=["batch", "attempt"], how="left_semi")
    heads = bounded_broadcast(rows.select(*key_cols, "batch").groupBy(*key_cols).agg(
        F.max("batch").alias("batch")))
    return rows.join(heads, on=[*key_cols, "batch"], how="left_semi")


def read_versions(spark: SparkSession, root: str, schema: T.StructType, format: str,
                  **options) -> DataFrame | None:
    """Every stored version under ``root`` with ``batch`` and ``attempt``; None before the first."""
    full = T.StructType(list(schema.fields) + VERSION_FIELDS)
    try:
        return spark.read.schema(full).options(**options).format(format).load(data_dir(root))
    except AnalysisException as error:
        _require_missing(error)
        return None


def versioned_batch_writer(root: str, write, write_full=None, full_every: int | None = None):
    """A ``foreachBatch`` function that runs ``write(batch_df, folder)`` once per micro-batch.

    The batch is skipped when it is already committed; otherwise ``write``
    writes its version into a fresh attempt folder, and the attempt is then
    committed. With ``write_full`` and ``full_every``, every batch whose id is
    a multiple of ``full_every`` runs ``write_full(batch_df, folder)`` instead,
    which must write the whole current content, and is committed as full.
    """

    def run(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if is_committed(spark, root, batch_id, query):
            return
        attempt = new_attempt()
        full = write_full is not None and bool(full_every) and batch_id % full_every == 0
        (write_full if full else write)(batch_df, version_dir(root, batch_id, attempt))
        commit(spark, root, batch_id, attempt, full=full, query=query)

    return run
