"""Column expressions shared by the operators: text matching, statement shapes and kill commands."""

from fleet_triage.functions.commands import kill_command
from fleet_triage.functions.statements import named_tables, shape_text, statement_digest, statement_shape
from fleet_triage.functions.text import matches, normalized

__all__ = ["kill_command", "matches", "named_tables", "normalized", "shape_text", "statement_digest",
           "statement_shape"]
