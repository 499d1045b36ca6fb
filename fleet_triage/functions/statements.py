"""Statement shapes: SQL text without its literals and comments, and the tables it names.

Two statements that differ only in literals, comments, white space or the case
of ASCII letters have the same shape, so sessions running the same code count
together. One regular expression reads a statement from left to right, token by
token, entirely in the JVM. All repetition in it is possessive: a statement of
any length is read in one pass and without recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARK = "A"
"""Stands before each token while a shape is built: lower-cased text cannot hold it."""

_COMMENT = r"/\*(?s:.*?)(?:\*/|\z)|#[^\n]*+|-- [^\n]*+"
_PART = r"(?:[a-z0-9_$.\x{80}-\x{10FFFF}]|`[^`]*+(?:`|\z))"
_NUMBER = rf"\.?([0-9]){_PART}*+"
_WORD = rf"({_PART}++)"
_QUOTED = r"""(')(?:[^'\\]++|\\(?s:.)|'')*+(?:'|\\?\z)|(")(?:[^"\\]++|\\(?s:.)|"")*+(?:"|\\?\z)"""
_SPACE = r"[ \t\n\x0B\f\r]++"
TOKEN = f"{_COMMENT}|{_SPACE}|{_NUMBER}|{_WORD}|{_QUOTED}|((?s:.))"

SKIPPED = "low_priority|ignore|ifAexists|ifAnotAexists"
"""Words that may stand between a keyword and the table it introduces."""
TABLE_NAME = (rf"(?<![^A])(?:from|join|into|table|(?<!(?:^|A)(?:for|key)A)update)"
              rf"(?=(?:A(?:{SKIPPED})(?![^A]))*+A([a-z_$.`\x{{80}}-\x{{10FFFF}}][^A]*+))")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z as a-z and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def statement_shape(statement: Column) -> Column:
    """The statement's tokens, joined by ``MARK``.

    Quoted strings and numbers become ``?``, comments vanish, and lists of
    literals and of bracketed literals shrink to their first element, so an
    IN-list has one shape whatever its length.
    """
    tokens = F.regexp_replace(ascii_lower(statement), TOKEN, f"{MARK}$1$2$3$4$5")
    tokens = F.regexp_replace(tokens, f"""{MARK}['"0-9]""", f"{MARK}?")
    tokens = F.btrim(F.regexp_replace(tokens, f"{MARK}{{2,}}", MARK), F.lit(MARK))
    tokens = F.regexp_replace(tokens, r"\?(?:A,A\?)++", "?")
    return F.regexp_replace(tokens, r"\(A\?A\)(?:A,A\(A\?A\))++", "(A?A)")


def shape_text(shape: Column) -> Column:
    """A shape as readable text: its tokens joined by single spaces."""
    return F.translate(shape, MARK, " ")


def statement_digest(statement: Column) -> Column:
    """The statement's shape as text; NULL for NULL, empty for a statement without tokens."""
    return shape_text(statement_shape(statement))


def named_tables(shape: Column, default_schema: Column) -> Column:
    """The distinct tables that a shape names, as an array of (table_schema, table_name).

    A table is the word after ``from``, ``join``, ``into``, ``table`` or
    ``update``; the locking clause ``for update`` and ``on duplicate key
    update`` introduce none. An unqualified name belongs to ``default_schema``.
    """
    def split(word: Column) -> Column:
        name = F.translate(word, "`", "")
        table = F.substring_index(name, ".", -1)
        before = F.substring(name, F.lit(1), F.length(name) - F.length(table) - 1)
        schema = F.when(F.contains(name, F.lit(".")), before).otherwise(ascii_lower(default_schema))
        return F.struct(schema.alias("table_schema"), table.alias("table_name"))

    return F.array_distinct(F.transform(F.regexp_extract_all(shape, F.lit(TABLE_NAME), F.lit(1)), split))
