"""Uploads kept from run to run, workbooks with dates, and pages of stored rows."""

import datetime
import io
import zipfile

import pandas as pd
import pytest

from tablelens.operators import pages
from tablelens.plans.upload_store import UploadStore
from tablelens.sources.workbooks import workbook


def files(spark, *rows):
    return spark.createDataFrame(list(rows), "path string, content binary")


def test_a_repeated_or_broken_run_adds_nothing_twice(spark, scratch, monkeypatch):
    book = workbook("Sales", pd.DataFrame({"region": ["north", "south"], "total": [3, 4]}))
    first = [("u/a.csv", b"id,v\n1,x\n2,y\n"), ("u/b.xlsx", book), ("u/c.csv", b"only,header\n")]
    later = [*first, ("u/copy.csv", first[0][1]), ("u/a.csv", b"id,v\n9,changed\n")]
    store = UploadStore(spark, scratch)
    assert store.table("registry") is None
    assert store.load(files(spark, *first)) == 1

    def counts():
        return {name: store.table(name).count() for name in ("registry", "stored_rows", "analyses", "rejected", "files")}

    once = counts()
    assert once == {"registry": 2, "stored_rows": 4, "analyses": 2, "rejected": 1, "files": 3}
    assert store.load(files(spark, *first)) == 2
    assert counts() == once

    with monkeypatch.context() as m:
        m.setattr("tablelens.plans.upload_store.Analysis", None)  # breaks after registry and rows are written
        with pytest.raises(TypeError):
            store.load(files(spark, *later))
    assert counts() == once
    assert store.load(files(spark, *later)) == 3
    registry = store.table("registry")
    assert {(r.path, r.sheet, r.run, r.row_count) for r in registry.collect()} == {
        ("u/a.csv", None, 1, 2), ("u/b.xlsx", "Sales", 1, 2), ("u/copy.csv", None, 3, 2)}
    assert registry.select("id").distinct().count() == 3 and store.table("stored_rows").count() == 6


def with_part(book, name, text):
    """The workbook with one part written anew."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(out, "w") as new:
        for part in old.namelist():
            new.writestr(part, text if part == name else old.read(part))
    return out.getvalue()


def test_pages_hold_each_row_once(spark, scratch):
    rows = [(i, "big" if i % 10 else "small", i // 3, f"r{i}") for i in range(950)] + [(3, "big", 1, "r3"), (990, "lost", 0, "")]
    table = spark.createDataFrame(rows, "id long, dataset_id string, row_index long, row_data string")
    registry = spark.createDataFrame([("big", "ann"), ("small", "bob"), ("none", "bob")], "id string, owner_id string")
    written = pages.write_pages(table, registry, f"{scratch}/pages")
    got = {(r.dataset_id, r.page): (r.owner_id, r["rows"], r.first_row_index, r.last_row_index) for r in pages.page_overview(written, 100).collect()}
    expected = {}
    for name, owner in (("big", "ann"), ("small", "bob")):
        mine = sorted((r[2], r[0]) for r in rows if r[1] == name)
        for at in range(0, len(mine), 100):
            part = mine[at:at + 100]
            expected[name, at // 100] = (owner, len(part), part[0][0], part[-1][0])
    assert got == expected
    page = pages.open_page(spark, f"{scratch}/pages", "big", "ann", 100, 50).collect()
    assert [(r.row_index, r.id) for r in page] == sorted((r[2], r[0]) for r in rows if r[1] == "big")[100:150]
    assert pages.open_page(spark, f"{scratch}/pages", "big", "bob").count() == 0
    with pytest.raises(ValueError):
        pages.open_page(spark, f"{scratch}/pages", "big", "ann", 0, 1001)
