"""Sources and sinks: snapshot tables, raw collector lines, archives and kill scripts."""

from fleet_triage.sources.archive import read_archive, write_archive
from fleet_triage.sources.lines import (
    LINE_SCHEMA,
    parse_lines,
    read_ingested,
    read_lines,
    read_quarantine,
    rejected_rows,
    valid_rows,
    write_outcomes,
)
from fleet_triage.sources.processlist import check_stored_schema, never_null_guard, read_processlist
from fleet_triage.sources.scripts import read_kill_scripts, write_kill_scripts
from fleet_triage.sources.storage import ensure_checkpoint_dir, new_output_dir, table_path

__all__ = [
    "LINE_SCHEMA", "check_stored_schema", "ensure_checkpoint_dir", "never_null_guard",
    "new_output_dir", "parse_lines", "read_archive", "read_ingested", "read_kill_scripts",
    "read_lines", "read_processlist", "read_quarantine", "rejected_rows", "table_path",
    "valid_rows", "write_archive", "write_kill_scripts", "write_outcomes",
]
