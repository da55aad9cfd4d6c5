"""Column expressions that pull SQL out of model replies and screen it as read-only."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelens.functions.text import WS, trim_ws

# Whole words that make a statement unsafe to run, matched case-insensitively anywhere.
BLOCKED_WORDS = (
    "INSERT", "UPDATE", "DELETE", "DROP", "ALTER", "CREATE", "COPY", "EXPORT", "IMPORT", "ATTACH",
    "DETACH", "INSTALL", "LOAD", "PRAGMA", "CALL", "SET", "RESET", "MERGE", "TRUNCATE", "VACUUM",
    "READ_CSV", "READ_JSON", "READ_PARQUET", "READ_TEXT", "HTTPFS", "SECRET",
)

# Function calls that reach outside the query engine; statements using them never run.
UNSAFE_CALLS = ("reflect", "try_reflect", "java_method")

FENCED = r"(?s)```(?i:sql)?" + WS + r"*(.*?)```"
_WORD = r"[\p{L}\p{N}_]"


def extract_sql(text: Column) -> Column:
    """The SQL of a reply: fenced block, else lines from the first SELECT/WITH line, else all text."""
    t = F.coalesce(text, F.lit(""))
    fenced = F.regexp_extract(t, FENCED, 1)
    has_fence = t.rlike(FENCED)
    lines = F.filter(F.transform(F.split(t, r"\r\n|\n|\r"), lambda x: trim_ws(x)), lambda x: x != "")
    start = F.array_position(F.transform(lines, lambda x: x.rlike(r"(?i)^(select|with)")), True)
    from_select = F.array_join(F.slice(lines, F.greatest(start, F.lit(1)).cast("int"), F.size(lines)), "\n")
    picked = F.when(has_fence, fenced).when(start > 0, from_select).otherwise(t)
    s = trim_ws(picked)
    s = trim_ws(F.regexp_replace(F.regexp_replace(s, r"^```(?i:sql)?", ""), r"```$", ""))
    return trim_ws(F.regexp_replace(s, r";+$", ""))


def blocked_word_pattern() -> str:
    return rf"(?i)(?<!{_WORD})(" + "|".join(BLOCKED_WORDS) + rf")(?!{_WORD})"


_NOT_CODE = re.compile(r"'(?:[^'\\]|\\.|'')*'|--[^\n]*|/\*.*?\*/", re.S)
_UNSAFE = re.compile(r"(?is)(?<!\w)(?:(?:" + "|".join(UNSAFE_CALLS) + r")\s*\(|transform\s*\(.*?\)\s*using(?!\w)|global_temp(?!\w))")


def reaches_outside(sql: str) -> bool:
    """Whether a statement calls into the JVM, runs a script or names views of other sessions, however it is spelt."""
    code = _NOT_CODE.sub(lambda m: "''" if m[0][0] == "'" else " ", sql)
    return bool(_UNSAFE.search(re.sub(r'["`]', "", code)))


def screen_reason(sql: Column) -> Column:
    """First failing read-only rule ('empty', 'semicolon', 'not_select', 'blocked_word') or null."""
    s = F.coalesce(sql, F.lit(""))
    first_word = F.upper(F.element_at(F.split(trim_ws(s), rf"(?U){WS}+"), 1))
    return (
        F.when(trim_ws(s) == "", "empty")
        .when(s.contains(";"), "semicolon")
        .when(~first_word.isin("SELECT", "WITH"), "not_select")
        .when(s.rlike(blocked_word_pattern()), "blocked_word")
    )
