"""The masked session archive: stable pseudonyms, and no trace of originals or of the secret."""

from __future__ import annotations

import os

from conftest import rows_of
from fleet_triage import jobs, plans
from fleet_triage.sources.processlist import read_processlist


def _machine(host: str) -> str:
    return host.rpartition(":")[0] if ":" in host else host


def test_pseudonyms_stand_for_accounts_and_machines(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/odd"
    secret = b"made-up secret of this test"
    masked = jobs.masked_session_archive(spark, tables, secret, f"{scratch_dir}/masked")
    again = jobs.masked_session_archive(spark, tables, secret, f"{scratch_dir}/again")
    other = jobs.masked_session_archive(spark, tables, b"another", f"{scratch_dir}/other")
    rows = {r[:3]: r for r in rows_of(masked)}
    assert rows == {r[:3]: r for r in rows_of(again)} and masked.count() == len(rows)
    sessions = {(r["server_id"], r["captured_at"], r["id"]): r
                for r in read_processlist(spark, f"{tables}/proc_snapshots.parquet").collect()}
    assert rows.keys() == sessions.keys()
    accounts = {(sessions[k]["user"].rstrip(" ").lower(), r[3]) for k, r in rows.items()}
    clients = {(_machine(sessions[k]["host"]), r[4]) for k, r in rows.items()}
    for pairs in (accounts, clients):
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        assert all(p and not (a and a in p) for a, p in pairs)
    assert not {r[3] for r in rows.values()} & {r[3] for r in rows_of(other)}
    for k, r in rows.items():
        s = sessions[k]
        assert r[5:9] == (s["db"], s["command"], s["time"], s["state"]) and (r[9] is None) == (s["info"] is None)


def test_the_secret_is_in_no_plan_and_no_file(spark, data_dir, scratch_dir):
    secret = b"made-up-secret-0123456789"
    sessions = read_processlist(spark, f"{data_dir}/odd/proc_snapshots.parquet")
    masked = plans.masked_sessions(sessions, secret)
    assert secret.decode() not in masked._jdf.queryExecution().toString()
    masked.write.parquet(f"{scratch_dir}/masked")
    for folder, _, files in os.walk(scratch_dir):
        for name in files:
            with open(os.path.join(folder, name), "rb") as f:
                assert secret not in f.read()
