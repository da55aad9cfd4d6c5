import re

from pyspark.sql import functions as F

from tablelens.functions.sqltext import BLOCKED_WORDS, extract_sql, screen_reason


def extract_expected(text):
    """Plain-Python statement of the extraction rules."""
    if text is None:
        return ""
    m = re.search(r"```(?:[sS][qQ][lL])?\s*(.*?)```", text, re.S)
    if m:
        s = m.group(1)
    else:
        lines = [ln.strip() for ln in re.split(r"\r\n|\n|\r", text)]
        lines = [ln for ln in lines if ln]
        idx = next((i for i, ln in enumerate(lines) if re.match(r"(?i)(select|with)", ln)), None)
        s = "\n".join(lines[idx:]) if idx is not None else text
    s = s.strip()
    s = re.sub(r"^```(?:[sS][qQ][lL])?", "", s)
    s = re.sub(r"```$", "", s).strip()
    return re.sub(r";+$", "", s).strip()


def screen_expected(sql):
    if not sql.strip():
        return "empty"
    if ";" in sql:
        return "semicolon"
    if sql.split()[0].upper() not in ("SELECT", "WITH"):
        return "not_select"
    if re.search(r"(?i)(?<![^\W])(" + "|".join(BLOCKED_WORDS) + r")(?![^\W])", sql):
        return "blocked_word"
    return None


# Replies below are made up for the test.
REPLIES = [
    "Sure! Here is the query:\n\n```sql\nSELECT a FROM dataset\n```\nDone.",
    "```SQL\nselect * from dataset;\n```",
    "```\n-- note\nSELECT 1\n```",
    "Here you go.\n  WITH t AS (SELECT 1) SELECT * FROM t;  \n\nThanks",
    "DROP TABLE dataset;",
    "x; ;",
    "",
    None,
    "SELECT created_at, updated FROM dataset",
    "SELECT 'please drop it' FROM dataset",
    "SELECT * FROM dataset WHERE note = '删除DROP'",
    "I cannot answer that.",
    "select a\nfrom dataset\n\nlimit 5;;",
]


def test_extract_and_screen_match_the_rules(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(REPLIES)], "i int, text string")
    rows = df.select("i", extract_sql(F.col("text")).alias("sql")).withColumn("reason", screen_reason(F.col("sql"))).collect()
    for r in sorted(rows, key=lambda r: r.i):
        exp = extract_expected(REPLIES[r.i])
        assert r.sql == exp, (REPLIES[r.i], r.sql, exp)
        assert r.reason == screen_expected(exp), (exp, r.reason)
