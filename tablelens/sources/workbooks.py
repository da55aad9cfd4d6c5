"""Writing tables as ``.xlsx`` workbooks with real number and date cells."""

from __future__ import annotations

import io
import re
import zipfile
from xml.sax.saxutils import escape, quoteattr

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tablelens.operators.numbering import number_rows

#: Data rows of one workbook; a sheet holds 1,048,576 rows at most.
MOST_ROWS = 1_000_000
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_NOT_IN_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ud800-\udfff\ufffe\uffff]")
_FIRST_DAY = pd.Timestamp(1899, 12, 30)
#: The second style shows a date and time (format 22), the first a plain number.
_STYLES = (f'<styleSheet xmlns="{_MAIN}"><fonts count="1"><font/></fonts><fills count="1"><fill/></fills><borders count="1"><border/>'
           '</borders><cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="2"><xf numFmtId="0"/>'
           '<xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>')


def _cell(value: object) -> str:
    if value is None or value is pd.NaT or value != value:
        return "<c/>"
    if isinstance(value, pd.Timestamp):
        return f'<c s="1"><v>{(value - _FIRST_DAY).total_seconds() / 86400!r}</v></c>'
    if isinstance(value, bool):
        return f'<c t="b"><v>{value:d}</v></c>'
    if isinstance(value, (int, float)):  # a workbook knows one kind of number, and pandas reads whole ones beside nulls as floats
        return f"<c><v>{int(value) if value == value // 1 else value!r}</v></c>"
    return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(_NOT_IN_XML.sub(chr(0xFFFD), str(value)))}</t></is></c>'


def workbook(sheet: str, table: pd.DataFrame) -> bytes:
    """One sheet with a header row. Characters that XML cannot hold become U+FFFD."""
    columns = [list(table.columns), *zip(*(table[c].astype(object) for c in table.columns))]
    rows = "".join(f"<row>{''.join(map(_cell, row))}</row>" for row in columns)
    parts = {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE}/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        + "".join(f'<Override PartName="/xl/{name}.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.{kind}+xml"/>'
                  for name, kind in (("workbook", "sheet.main"), ("worksheets/sheet1", "worksheet"), ("styles", "styles"))) + "</Types>",
        "_rels/.rels": f'<Relationships xmlns="{_PACKAGE}/relationships"><Relationship Id="r1" Type="{_LINKS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><sheets><sheet name={quoteattr(sheet)} sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE}/relationships"><Relationship Id="r1" Type="{_LINKS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="r2" Type="{_LINKS}/styles" Target="styles.xml"/></Relationships>',
        "xl/styles.xml": _STYLES,
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN}"><sheetData>{rows}</sheetData></worksheet>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, '<?xml version="1.0" encoding="UTF-8"?>' + text)
    return out.getvalue()


def workbooks_by(df: DataFrame, group_col: str, order: list[Column], sheet: str) -> DataFrame:
    """``group_col, path, content``: a workbook per group with the other columns, rows in order.

    A group of more than ``MOST_ROWS`` rows gets several workbooks, each written by a task of its own.
    Times are written as the session's time zone shows them.
    """
    columns = [c for c in df.columns if c != group_col]
    numbered = number_rows(df, [group_col], order, "_place")
    numbered = numbered.withColumn("_book", F.expr(f"_place div {MOST_ROWS}"))
    group_type = df.schema[group_col].dataType.simpleString()

    def write(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        group, book = key
        name = f"{sheet}.xlsx" if book == 0 else f"{sheet}-{book + 1}.xlsx"
        return pd.DataFrame({"g": [group], "path": [f"{group}/{name}"],
                             "content": [workbook(sheet, rows.sort_values("_place")[columns])]})

    return numbered.groupBy(group_col, "_book").applyInPandas(write, f"g {group_type}, path string, content binary").withColumnRenamed("g", group_col)
