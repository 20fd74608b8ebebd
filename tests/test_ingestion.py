"""Tests for file ingestion. All file content is synthetic, and much of it is deliberately malformed."""

import io
import json
import os
import zipfile
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import at_hour, collect_rows
from wearline.sources.delimited import parse_delimited_files
from wearline.sources.fleet import Fleet

CSV_HEADER = "datetime,machineID,volt,rotate,pressure,vibration\n"


def _make_telemetry_csv(*volts_by_hour: tuple[int, object]) -> str:
    return CSV_HEADER + "".join(
        f"{at_hour(hour)},1,{volt},1,1,1\n" for hour, volt in volts_by_hour
    )


def _make_workbook(rows_xml: str, shared: str) -> bytes:
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f"""<workbook {main_xmlns} xmlns:r="{rels_ns}">
            <sheets><sheet r:id="data"/><sheet r:id="notes"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="notes" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="data" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet7.xml"/>
            <Relationship Id="words" Type="{rels_ns}/sharedStrings" Target="words.xml"/></Relationships>""",
        "xl/worksheets/sheet1.xml": f'<worksheet {main_xmlns}><row r="2"><c><v>0</v></c></row></worksheet>',
        "xl/worksheets/sheet7.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/words.xml": f"<sst {main_xmlns}>{shared}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as workbook:
        for name, xml in parts.items():
            workbook.writestr(name, xml)
    return buffer.getvalue()


def _make_workbook_from_rows(*rows: list) -> bytes:
    def format_cell(value: object) -> str:
        return (
            f'<c t="inlineStr"><is><t>{value}</t></is></c>'
            if isinstance(value, str)
            else f"<c><v>{value}</v></c>"
        )

    return _make_workbook(
        "".join(f"<row>{''.join(map(format_cell, row))}</row>" for row in rows), ""
    )


def test_exports_are_routed_by_first_filename_keyword_and_support_multiline_values(
    spark, tmp_path
):
    (tmp_path / "Maint_ERRORS.csv").write_text(
        'datetime,machineid,errorid\n2015-01-01 01:00:00,1,"two\nlines"\n'
    )
    (tmp_path / "all machines.csv").write_text("machineid,model,age\n1,model1,2\n")
    (tmp_path / "machines_failures.csv").write_text("datetime,machineid,failure\n")
    fleet = Fleet.from_exports(spark, str(tmp_path), line_breaks=True)
    assert collect_rows(fleet.table("error_log")) == [(at_hour(1), 1, "two\nlines")]
    assert collect_rows(fleet.machines) == [(1, "model1", 2)]
    assert (
        fleet.table("failure_log").isEmpty()
        and not fleet.has("maint_log")
        and not fleet.has("telemetry")
    )
