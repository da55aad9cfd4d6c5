import random
import re

from tablelens.functions import double_text, parse_date_text, py_round
from tablelens.settings import DATE_FORMATS


def test_rounding_and_float_text_match_python(spark):
    rnd = random.Random(7)
    vals = [72.5, 310.0, 1e7, 12345678.9, 1.5e-4, 1e-4, 5e-5, 1e16, 1.5e-5, 0.1, 2.675, 1 / 3, -2.5e8, 0.00005]
    vals += [rnd.randint(0, 20000) / rnd.randint(1, 20000) for _ in range(1500)]
    vals += [k / 20000 for k in range(1, 300)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = df.select("x", double_text("x").alias("t"), py_round("x", 4).alias("r4"), py_round("x", 1).alias("r1")).collect()
    for r in rows:
        assert r.t == repr(r.x)
        assert r.r4 == round(r.x, 4)
        assert r.r1 == round(r.x, 1)


def test_negative_zero_and_nan_text(spark):
    df = spark.createDataFrame([(-0.0,), (float("nan"),), (None,)], "x double")
    assert [r.t for r in df.select(double_text("x").alias("t")).collect()] == ["0.0", "nan", None]


def test_date_layouts(spark):
    cases = {
        "2024-01-15": True, "2024/1/5": True, "15.01.2024": True, "01/15/2024": True,
        "2025-04-10 08:32:00": True, " 2024-01-15 ": True, "2025-04-26T09:51:44": True,
        "unknown": False, "2024-13-45": False, "": False, "2024-02-30": False, "2024-01-15 08:32": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.ok for r in df.select("s", parse_date_text("s").isNotNull().alias("ok")).collect()}
    assert got == cases


def test_localize_translates_values_messages_and_labels(spark):
    from tablelens.operators.localize import localize_findings
    df = spark.createDataFrame(
        [("high", "missing_values", "age", "12 missing (4.0%)", "Not one row has a value here.", "custom text")],
        "severity string, issue_type string, column string, metric string, details string, recommendation string")
    assert localize_findings(df, "en").collect() == df.collect()
    zh = localize_findings(df, "zh")
    assert zh.columns == ["严重度", "问题类型", "字段", "指标", "说明", "建议"]
    r = zh.collect()[0]
    assert tuple(r) == ("高", "缺失值", "age", "12 缺失（4.0%）", "没有任何一行在此有取值。", "custom text")


def test_only_texts_shaped_like_a_layout_are_parsed():
    from tablelens.functions.dates import _shape
    assert re.fullmatch(_shape("yyyy-M-d'T'H:m:s"), "2025-04-26T09:51:44")
    assert not any(re.fullmatch(_shape(f), x) for f in DATE_FORMATS for x in ("72.5", "2024", "unknown", ""))
    assert re.fullmatch(_shape("d MMM yyyy"), "5 Jan 2024")
