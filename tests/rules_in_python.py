"""Plain pandas statement of the profiling and quality rules, used as the expected answer."""

import math
import re

import numpy as np
import pandas as pd

TARGET_WORDS = ("target", "label", "class", "churn", "fraud", "default", "survived", "clicked", "converted", "purchased")
ID_TOKENS = {"id", "uuid", "guid", "key", "code", "number", "no"}
DATE_RE = re.compile(r"^\d{4}[-/]\d{1,2}[-/]\d{1,2}")


def norm(name):
    return name.strip().lower().replace("-", "_").replace(" ", "_")


def parses(text, layouts=("%Y-%m-%d", "%Y/%m/%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%d.%m.%Y", "%m/%d/%Y")):
    from datetime import datetime
    t = text.strip()
    for f in layouts:
        try:
            datetime.strptime(t, f)
            return True
        except ValueError:
            pass
    return False


def text_of(v):
    if isinstance(v, float):
        return repr(v)
    return str(v)


def profile(df: pd.DataFrame, dtypes: dict) -> pd.DataFrame:
    n = len(df)
    out = []
    for pos, c in enumerate(df.columns, start=1):
        s = df[c]
        nn = [v for v in s if v is not None and not (isinstance(v, float) and math.isnan(v))]
        u = len(set(nn))
        ur = round(u / max(n, 1), 4)
        name = norm(c)
        sample = [text_of(v) for v in nn[:100]]
        hint = sum(bool(DATE_RE.match(x)) for x in sample) / len(sample) if sample else 0.0
        parse = sum(parses(x) for x in sample) / len(sample) if sample else 0.0
        mean_len = sum(len(x) for x in sample) / len(sample) if sample else 0.0
        is_target = 2 <= u <= 20 and any(w in name for w in TARGET_WORDS)
        is_id = bool(set(re.split(r"[_.]", name)) & ID_TOKENS) or (n >= 30 and ur >= 0.9 and u >= 20)
        is_dt = bool(sample) and (any(h in name for h in ("date", "time", "created", "updated")) or hint >= 0.6) and parse >= 0.8
        low = (2 <= u <= 5) if n < 30 else (u <= 10 and u / n <= 0.2)
        is_text = mean_len >= 40 or (n >= 30 and ur >= 0.5 and u >= 20)
        dt = dtypes[c]
        numeric = dt in ("bigint", "double")
        if u == 0:
            st = "empty_field"
        elif is_target:
            st = "target_variable"
        elif is_id:
            st = "id_field"
        elif is_dt:
            st = "datetime_feature"
        elif dt == "boolean":
            st = "categorical_feature"
        elif numeric and low:
            st = "categorical_feature"
        elif numeric:
            st = "numerical_feature"
        elif dt == "string" and is_text:
            st = "text_feature"
        elif dt == "string":
            st = "categorical_feature"
        else:
            st = "unknown_feature"
        seen = []
        for v in nn:
            if v not in seen:
                seen.append(v)
            if len(seen) == 3:
                break
        out.append(dict(column=c, position=pos, missing_count=n - len(nn), missing_rate=round((n - len(nn)) / max(n, 1), 4),
                        unique_count=u, unique_rate=ur, smart_type=st,
                        example_values=", ".join(text_of(v) for v in seen), values=nn))
    return pd.DataFrame(out)


def issues(df: pd.DataFrame, prof: pd.DataFrame) -> list[tuple]:
    n = len(df)
    res = []
    keyed = [tuple("<null>" if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in row)
             for row in df.itertuples(index=False)]
    dup = n - len(set(keyed))
    if dup:
        res.append(("high" if dup / n >= 0.1 else "medium", "duplicate_rows", "", dup))
    for r in prof.itertuples():
        if r.missing_count > 0:
            sev = "high" if r.missing_rate >= 0.3 else "medium" if r.missing_rate >= 0.1 else "low"
            res.append((sev, "missing_values", r.column, r.missing_count))
        if r.smart_type == "empty_field":
            res.append(("high", "empty_field", r.column, n))
        elif r.unique_count == 1:
            res.append(("medium", "constant_field", r.column, len(r.values)))
        if r.smart_type == "id_field":
            res.append(("low", "identifier_field", r.column, r.unique_count))
        if r.smart_type in ("categorical_feature", "text_feature") and r.unique_count >= 20 and r.unique_rate >= 0.5:
            res.append(("medium", "high_cardinality", r.column, r.unique_count))
        if r.smart_type == "numerical_feature" and len(r.values) >= 8:
            v = np.array(r.values, dtype=float)
            q1, q3 = np.quantile(v, [0.25, 0.75])
            if q3 != q1:
                lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
                k = int(((v < lo) | (v > hi)).sum())
                if k:
                    res.append(("high" if k / len(v) >= 0.05 else "medium", "numeric_outliers", r.column, k))
        if r.smart_type == "target_variable":
            counts = pd.Series(r.values).value_counts()
            share = counts.min() / counts.sum()
            if len(counts) >= 2 and share < 0.35:
                res.append(("high" if share < 0.2 else "medium", "target_imbalance", r.column, None))
    order = {"high": 0, "medium": 1, "low": 2}
    return sorted(res, key=lambda x: (order[x[0]], x[1], x[2]))


def plan(prof: pd.DataFrame) -> list[tuple]:
    """Analysis plan rows (analysis_type, chart_type, columns) from a profile in column order."""
    by = {t: list(prof.loc[prof.smart_type == t, "column"]) for t in
          ("numerical_feature", "categorical_feature", "datetime_feature", "target_variable")}
    out = [("numeric_distribution", "histogram", [c]) for c in by["numerical_feature"][:4]]
    out += [("category_distribution", "bar_chart", [c]) for c in by["categorical_feature"][:4]]
    out += [("time_trend", "line_chart", [c]) for c in by["datetime_feature"][:2]]
    if by["target_variable"]:
        t = by["target_variable"][0]
        out.append(("target_distribution", "bar_chart", [t]))
        out += [("target_by_category", "grouped_bar_chart", [c, t]) for c in by["categorical_feature"][:3]]
    if len(by["numerical_feature"]) >= 2:
        out.append(("correlation_heatmap", "heatmap", by["numerical_feature"]))
    return out[:15]
