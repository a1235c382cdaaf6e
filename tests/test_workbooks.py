"""Workbook rows: header mapping, rejects, blank plan records, and the .xlsx decoder."""

from __future__ import annotations

import io
import os
import zipfile

from routewise.plans import inputs
from routewise.sources import workbooks as wb
from routewise.sources.landing import Landing
from tests.landing_fixtures import (
    DELAY_SCHEMA,
    PERF_SCHEMA,
    PLAN_SCHEMA,
    SHEET_SCHEMA,
    SNAPSHOT_SCHEMA,
    SOURCE_SCHEMA,
    ts,
)


def cell(col, value, formula=None):
    return {"col": col, "value": value, "formula": formula}


def _landing(spark, files, sheets):
    return Landing(
        source_files=spark.createDataFrame(files, SOURCE_SCHEMA),
        route_perf=spark.createDataFrame([], PERF_SCHEMA),
        stage_delay=spark.createDataFrame([], DELAY_SCHEMA),
        action_plan=spark.createDataFrame([], PLAN_SCHEMA),
        all_routes=spark.createDataFrame([], SNAPSHOT_SCHEMA),
        sheet_cells=spark.createDataFrame(sheets, SHEET_SCHEMA),
        materialize=False,
    )


def _books(spark):
    # Made-up workbooks: a perf export whose notes sheet is inactive, a plan with a
    # banner, a blank record and a quoted line break, and a workbook whose active
    # sheet holds only notes.
    files = [
        (10, "d", "week", "城市线路周报20250301-20250307.xlsx", ".xlsx", 1, ts(8)),
        (11, "d", "report", "省区问题线路跟进表202503.xlsx", ".xlsx", 1, ts(9)),
        (12, "d", "week", "各环节延误量周报20250301-20250307.xlsx", ".xlsx", 1, ts(8)),
        (13, "d", "day", "~$城市线路0308.xlsx", ".xlsx", 1, ts(8)),
    ]
    sheets = [
        (10, "Sheet1", True, 1, [cell("A", " 日期 "), cell("B", "城市线路名称"), cell("C", "达成率(%)"), cell("D", "备注")]),
        (10, "Sheet1", True, 2, [cell("A", "2025-03-01"), cell("B", "A-B"), cell("C", "91.5", "=1-B2"), cell("D", "x")]),
        (10, "Sheet1", True, 3, [cell("B", "A-C")]),
        (10, "说明", False, 1, [cell("A", "日期")]),
        (11, "Sheet1", True, 1, [cell("A", "省区问题线路跟进表")]),
        (11, "Sheet1", True, 2, [cell("A", "省区"), cell("B", "GPT展示日期"), cell("C", "城市线路名称"), cell("D", "改善举措")]),
        (11, "Sheet1", True, 3, [cell("A", "P1"), cell("B", "2025/3/1"), cell("C", "A-B"), cell("D", 'add "one", truck\nnow')]),
        (11, "Sheet1", True, 5, [cell("C", "A-C")]),
        (11, "Sheet1", True, 6, []),
        (12, "说明", True, 1, [cell("A", "说明")]),
        (12, "Sheet1", False, 1, [cell("A", "日期")]),
        (13, "Sheet1", True, 1, [cell("A", "日期")]),
    ]
    return _landing(spark, files, sheets)


def test_workbook_fields_and_rejects(spark):
    landing = _books(spark)
    got = sorted(tuple(r) for r in landing.workbook_fields.collect())
    assert got == sorted([
        (10, 2, "report_date", "2025-03-01"), (10, 2, "route", "A-B"), (10, 2, "attainment_pct", "91.5"),
        (10, 3, "route", "A-C"),
        (11, 3, "province", "P1"), (11, 3, "report_date", "2025/3/1"), (11, 3, "route", "A-B"),
        (11, 3, "measure", 'add "one", truck\nnow'), (11, 5, "route", "A-C"),
    ])
    rejects = [r.file_id for r in wb.workbook_rejects(landing.sheet_cells, landing.manifest).collect()]
    assert rejects == [12]
    audit = {r.file_id: r for r in wb.workbook_sheet_audit(landing.sheet_cells, landing.manifest).collect()}
    assert (audit[10].sheets, audit[10].active_sheet, audit[10].data_on_active, audit[10].formula_cells) == (2, "Sheet1", True, 1)
    assert (audit[12].active_sheet, audit[12].data_on_active) == ("说明", False)
    assert 13 not in audit


def test_plan_records_keep_blank_rows(spark):
    landing = _books(spark)
    rows = sorted((r.src_row, r.province, r.route) for r in inputs.build_plan_rows_ordered(landing).collect())
    assert rows == [(3, "P1", "A-B"), (4, None, None), (5, None, "A-C"), (6, None, None)]


def _xlsx_bytes() -> bytes:
    # A made-up workbook: shared strings, a date-styled number, a boolean, a
    # formula with its cached value, and the second sheet active.
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml",
                    f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                    '<bookViews><workbookView activeTab="1"/></bookViews><sheets>'
                    '<sheet name="说明" sheetId="1" r:id="rId1"/><sheet name="Sheet1" sheetId="2" r:id="rId2"/>'
                    "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Type="ws" Target="worksheets/sheet1.xml"/>'
                    '<Relationship Id="rId2" Type="ws" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml",
                    f'<sst {ns}><si><t>日期</t></si><si><r><t>城市</t></r><r><t>线路名称</t></r></si></sst>')
        zf.writestr("xl/styles.xml",
                    f'<styleSheet {ns}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr">'
                    "<is><t>notes</t></is></c></row></sheetData></worksheet>")
        zf.writestr("xl/worksheets/sheet2.xml",
                    f'<worksheet {ns}><sheetData>'
                    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                    '<row r="2"><c r="A2" s="1"><v>45717</v></c><c r="B2" t="b"><v>1</v></c>'
                    '<c r="C2"><f>SUM(1,2)</f><v>3</v></c></row>'
                    '<row r="4"/>'
                    "</sheetData></worksheet>")
    return buf.getvalue()
