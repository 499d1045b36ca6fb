"""Streams over files that the tests land one at a time, with stops and restarts between them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fixtures import CAPTURED, EDGE_ROWS, session_rows
from fleet_triage import plans, streaming
from fleet_triage.schema import SESSION_SCHEMA
from fleet_triage.sources.lines import LINE_SCHEMA
from fleet_triage.sources.scripts import read_kill_scripts, write_kill_scripts
from fleet_triage.streaming import versions

LATER = CAPTURED + dt.timedelta(minutes=1)


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)


def run_once(query):
    query.awaitTermination()


def script_lines(df):
    return sorted((r["server_id"], r["captured_at"], r["line"], r["kill_cmd"]) for r in df.collect())


def test_kill_scripts_stay_current_across_late_rows_repeats_and_restarts(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    rows = session_rows(EDGE_ROWS)
    arrivals = [rows[:3], rows[3:9] + rows[:2], rows[9:] + rows[:9]]
    for part in arrivals:
        land(spark, part, SESSION_SCHEMA, landing)
        run_once(streaming.start_kill_script_stream(
            streaming.snapshot_stream(spark, landing), out, ckpt, "app", 3600, available_now=True))
    expected_dir = f"{scratch_dir}/expected"
    write_kill_scripts(plans.idle_report(spark.createDataFrame(rows, SESSION_SCHEMA), "app", 3600),
                       expected_dir)
    assert script_lines(streaming.current_kill_scripts(spark, out)) == \
        script_lines(read_kill_scripts(spark, expected_dir))
    # The last arrival only repeated rows of snapshot a and added b's: a got no new version.
    stored = versions.read_versions(spark, out, streaming.kill_scripts.FILE_SCHEMA, "text",
                                    wholetext=True)
    per_server = {r["server_id"]: r["n"] for r in
                  stored.groupBy("server_id").agg(F.countDistinct("batch").alias("n")).collect()}
    assert per_server == {"a": 2, "b": 1}


def test_latest_view_ignores_an_older_snapshot_arriving_late(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    newer = session_rows([r for r in EDGE_ROWS if r[0] == "a" and r[1] <= 3], LATER)
    older = session_rows(EDGE_ROWS)
    for part in ([newer[0]], older, newer[1:] + [newer[0]]):
        land(spark, part, SESSION_SCHEMA, landing)
        run_once(streaming.start_latest_activity_stream(
            streaming.snapshot_stream(spark, landing), out, ckpt, available_now=True))
    view = streaming.latest_activity_view(spark, out)
    expected = plans.latest_activity_report(spark.createDataFrame(older + newer, SESSION_SCHEMA))
    assert [tuple(r) for r in view.collect()] == [tuple(r) for r in expected.collect()]


def test_idle_report_stream_lists_each_target_once(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    rows = session_rows(EDGE_ROWS)
    for part in (rows[:6], rows[6:], rows):
        land(spark, part, SESSION_SCHEMA, landing)
        run_once(streaming.start_idle_report_stream(
            streaming.snapshot_stream(spark, landing), out, ckpt, "app", 3600, available_now=True))
    got = sorted((r["server_id"], r["id"]) for r in streaming.idle_report_table(spark, out).collect())
    assert got == [("a", 1), ("a", 3), ("a", 4), ("a", 8), ("b", 5000000000)]


def test_line_ingest_counts_a_line_once_across_increments(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    t = dt.datetime(2026, 2, 2, 12)
    body = '{"id": %d, "user": "app", "host": "h:1", "command": "Sleep", "time": 5}'
    # Lines made up for the test; line 2 arrives in two increments, line 3 is truncated.
    lines = [("s1", t, t + dt.timedelta(seconds=i), i, body % i) for i in range(3)]
    lines.append(("s1", t - dt.timedelta(days=3), t + dt.timedelta(seconds=3), 3, '{"id": 3'))
    for part in (lines[:3], lines[2:]):
        land(spark, part, LINE_SCHEMA, landing)
        streaming.run_incremental_line_ingest(streaming.line_stream(spark, landing), out, ckpt)
    assert sorted(r["line_no"] for r in streaming.ingested_sessions(spark, out).collect()) == [0, 1, 2]
    assert [r["line_no"] for r in streaming.quarantined_lines(spark, out).collect()] == [3]


def test_line_ingest_takes_lines_however_late_they_land(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    body = '{"id": 7, "user": "app", "host": "h:1", "command": "Sleep", "time": 5}'
    noon = dt.datetime(2026, 2, 2, 12)
    for line_no, minutes in [(1, 0), (2, 360), (3, 5), (1, 0)]:  # the last one repeats the first
        land(spark, [("s1", noon, noon + dt.timedelta(minutes=minutes), line_no, body)], LINE_SCHEMA, landing)
        streaming.run_incremental_line_ingest(streaming.line_stream(spark, landing), out, ckpt)
    assert sorted(r["line_no"] for r in streaming.ingested_sessions(spark, out).collect()) == [1, 2, 3]
    assert streaming.quarantined_lines(spark, out).count() == 0


@pytest.mark.parametrize("start,args", [
    (streaming.start_latest_activity_stream, ()), (streaming.start_kill_script_stream, ("app", 3600)),
    (streaming.start_connection_pressure_stream, ())], ids=["latest", "scripts", "pressure"])
def test_a_new_checkpoint_never_skips_rows_of_an_existing_output(spark, scratch_dir, start, args):
    landing, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    land(spark, session_rows(EDGE_ROWS), SESSION_SCHEMA, landing)
    run_once(start(streaming.snapshot_stream(spark, landing), out, f"{scratch_dir}/one", *args, available_now=True))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_once(start(streaming.snapshot_stream(spark, landing), out, f"{scratch_dir}/two", *args,
                       available_now=True))


def test_replayed_batch_writes_no_second_version(spark, scratch_dir):
    root = f"{scratch_dir}/store"
    writes = []

    def write(df, folder):
        writes.append(folder)
        df.write.parquet(folder)

    run = versions.versioned_batch_writer(root, write)
    batch = spark.createDataFrame([(1,)], "x int")
    run(batch, 0)
    run(batch, 0)
    run(batch, 1)
    assert len(writes) == 2
    assert sorted(r["batch"] for r in versions.committed(spark, root).collect()) == [0, 1]


def _retention_arrivals():
    # Made-up arrivals: snapshot a at CAPTURED, then a snapshot 30 days newer that
    # moves the watermark past it, then a late target of the first snapshot.
    first = session_rows(EDGE_ROWS[:3])
    newer = session_rows([("a", 1, "app", "Sleep", 7200, "", None)], CAPTURED + dt.timedelta(days=30))
    late = session_rows([("a", 3, "app", "Sleep", 3601, "", None)])
    return [first, newer, late]


def _run_kill_script_arrivals(spark, scratch_dir, retention):
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for part in _retention_arrivals():
        land(spark, part, SESSION_SCHEMA, landing)
        run_once(streaming.start_kill_script_stream(
            streaming.snapshot_stream(spark, landing), out, ckpt, "app", 3600, available_now=True,
            state_retention=retention))
    return [(r["captured_at"], r["line"], r["kill_cmd"])
            for r in streaming.current_kill_scripts(spark, out).orderBy("captured_at", "line").collect()]


def test_kill_scripts_without_retention_take_any_late_row(spark, scratch_dir):
    assert _run_kill_script_arrivals(spark, scratch_dir, None) == [
        (CAPTURED, 1, "KILL 1;"), (CAPTURED, 2, "KILL 3;"), (CAPTURED, 3, "KILL 4;"),
        (CAPTURED + dt.timedelta(days=30), 1, "KILL 1;")]


def test_kill_scripts_with_retention_drop_rows_behind_the_watermark(spark, scratch_dir):
    assert _run_kill_script_arrivals(spark, scratch_dir, "14 days") == [
        (CAPTURED, 1, "KILL 1;"), (CAPTURED, 2, "KILL 4;"), (CAPTURED + dt.timedelta(days=30), 1, "KILL 1;")]


def test_idle_report_stream_takes_any_late_row(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for part in _retention_arrivals():
        land(spark, part, SESSION_SCHEMA, landing)
        run_once(streaming.start_idle_report_stream(
            streaming.snapshot_stream(spark, landing), out, ckpt, "app", 3600, available_now=True))
    got = sorted((r["captured_at"], r["id"]) for r in streaming.idle_report_table(spark, out).collect())
    assert got == [(CAPTURED, 1), (CAPTURED, 3), (CAPTURED, 4), (CAPTURED + dt.timedelta(days=30), 1)]


def test_latest_view_reads_from_the_newest_full_version(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    older = session_rows(EDGE_ROWS)
    newer = session_rows([r for r in EDGE_ROWS if r[0] == "a" and r[1] <= 3], LATER)
    # Server b arrives only in the first batch, so later full versions must carry it over.
    arrivals = [older, newer[:1], newer[1:2] + older[:3], newer[2:]]
    for part in arrivals:
        land(spark, part, SESSION_SCHEMA, landing)
        run_once(streaming.start_latest_activity_stream(
            streaming.snapshot_stream(spark, landing), out, ckpt, available_now=True, full_every=2))
    assert versions.base_batch(spark, out) == 2
    view = streaming.latest_activity_view(spark, out)
    expected = plans.latest_activity_report(spark.createDataFrame(older + newer, SESSION_SCHEMA))
    assert [tuple(r) for r in view.collect()] == [tuple(r) for r in expected.collect()]


def test_connection_pressure_stream_counts_each_session_once(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    rows = session_rows(EDGE_ROWS) + session_rows(EDGE_ROWS[:4], LATER)
    # Made-up inventory: server a with a limit, server b with none, server c never seen.
    servers = spark.createDataFrame([("a", "web", 20), ("b", "web", None), ("c", "etl", 5)],
                                    "server_id STRING, cluster STRING, max_connections INT")
    for part in (rows[:5], rows[3:9] + rows[:2], rows[9:] + rows[:9]):
        land(spark, part, SESSION_SCHEMA, landing)
        run_once(streaming.start_connection_pressure_stream(
            streaming.snapshot_stream(spark, landing), out, ckpt, available_now=True))
    view = streaming.connection_pressure_view(spark, out, servers)
    expected = plans.connection_pressure(spark.createDataFrame(rows, SESSION_SCHEMA), servers)
    assert view.columns == expected.columns
    assert [tuple(r) for r in view.collect()] == [tuple(r) for r in expected.collect()]
    assert [(r["server_id"], r["sessions"]) for r in view.collect()] == [("a", 10), ("a", 4), ("b", 2)]


def test_lock_wait_stream_lists_each_wait_once(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    rows = session_rows(EDGE_ROWS) + session_rows(EDGE_ROWS[5:6], LATER)
    for part in (rows[:6], rows[6:], rows):
        land(spark, part, SESSION_SCHEMA, landing)
        run_once(streaming.start_lock_wait_stream(
            streaming.snapshot_stream(spark, landing), out, ckpt, available_now=True))
    got = sorted(tuple(r) for r in streaming.lock_wait_table(spark, out).collect())
    expected = sorted(tuple(r) for r in plans.lock_wait_report(
        spark.createDataFrame(rows, SESSION_SCHEMA)).collect())
    assert got == expected
    assert [(r[0], r[3]) for r in got] == [("a", 6), ("a", 6)]


def test_connection_pressure_stream_with_retention_drops_rows_behind_the_watermark(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    servers = spark.createDataFrame([("a", "web", 20)], "server_id STRING, cluster STRING, max_connections INT")
    for part in _retention_arrivals():
        land(spark, part, SESSION_SCHEMA, landing)
        run_once(streaming.start_connection_pressure_stream(
            streaming.snapshot_stream(spark, landing), out, ckpt, available_now=True,
            state_retention="14 days"))
    view = streaming.connection_pressure_view(spark, out, servers)
    # The late row of the first snapshot (id 3) arrived after the watermark passed it.
    assert sorted((r["captured_at"], r["sessions"]) for r in view.collect()) == [
        (CAPTURED, 3), (CAPTURED + dt.timedelta(days=30), 1)]


def test_kill_script_versions_show_when_each_script_changed(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    rows = session_rows(EDGE_ROWS)
    for part in (rows[:3], rows[3:9] + rows[:2], rows[9:] + rows[:9]):
        land(spark, part, SESSION_SCHEMA, landing)
        run_once(streaming.start_kill_script_stream(
            streaming.snapshot_stream(spark, landing), out, ckpt, "app", 3600, available_now=True))
    versions = [tuple(r) for r in streaming.kill_script_versions(spark, out).collect()]
    # Snapshot a: targets 1 and 4 first, then 3 and 8; b only in the last arrival.
    assert [(s, lines, current) for s, _, _, lines, current in versions] == [
        ("a", 2, False), ("a", 4, True), ("b", 1, True)]
    current = {(s, c): n for s, c, _, n, is_current in versions if is_current}
    final = streaming.current_kill_scripts(spark, out).groupBy("server_id", "captured_at").count().collect()
    assert current == {(r["server_id"], r["captured_at"]): r["count"] for r in final}
