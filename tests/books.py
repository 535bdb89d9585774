"""Build small XLSX workbooks from scratch, giving tests full control over the XML."""

from __future__ import annotations

import io
import zipfile
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
OFFICE_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class RawXmlCell(NamedTuple):
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str = ""


class FormattedCell(NamedTuple):
    """A cell value with a number format, either a built-in ID or a custom format code."""

    value: float | str
    number_format: int | str


def letters(col_no: int) -> str:
    return (
        "" if col_no == 0 else letters((col_no - 1) // 26) + chr(65 + (col_no - 1) % 26)
    )


def zip_parts(parts: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_workbook_parts(
    sheets: dict[str, list | dict | str],
    *,
    shared: bool = False,
    date1904: bool = False,
    states: dict[str, str] | None = None,
    note: str = "",
) -> dict[str, str]:
    """Build a workbook's XML parts, keyed by path.

    Each sheet is a list of rows, a dict keyed by row number, or the XML inside ``sheetData``. Each
    row is a list of cells or a dict keyed by column number. Worksheet parts are numbered in
    reverse sheet order.
    """
    shared_strings: list[str] = []
    formats: list[int | str] = [0]

    def enumerate_items(items: list | dict) -> list:
        return (
            sorted(items.items())
            if isinstance(items, dict)
            else list(enumerate(items, 1))
        )

    def encode_cell(value) -> RawXmlCell:
        if isinstance(value, RawXmlCell):
            return value
        if isinstance(value, FormattedCell):
            formats.append(value.number_format)
            unstyled = encode_cell(value.value)
            return RawXmlCell(
                f'{unstyled.attributes} s="{len(formats) - 1}"', unstyled.content
            )
        if isinstance(value, bool):
            return RawXmlCell('t="b"', f"<v>{int(value)}</v>")
        if not isinstance(value, str):
            return RawXmlCell("", f"<v>{value:.17g}</v>")
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return RawXmlCell('t="inlineStr"', f"<is>{text}</is>")
        shared_strings.append(f"<si>{text}</si>")
        return RawXmlCell('t="s"', f"<v>{len(shared_strings) - 1}</v>")

    def render_row(row_no: int, values: list | dict) -> str:
        cells = (
            (col_no, encode_cell(v))
            for col_no, v in enumerate_items(values)
            if v is not None
        )
        xml = (
            f'<c r="{letters(n)}{row_no}" {c.attributes}>{c.content}</c>'
            for n, c in cells
        )
        return f'<row r="{row_no}">{"".join(xml)}</row>'

    parts, sheet_tags, rels = {}, [], []
    for i, (name, rows) in enumerate(sheets.items()):
        part_path = f"worksheets/sheet{len(sheets) - i}.xml"
        data = (
            rows
            if isinstance(rows, str)
            else "".join(render_row(*r) for r in enumerate_items(rows))
        )
        sheet_data = f"<sheetData>{data}</sheetData>"
        parts[f"xl/{part_path}"] = (
            f'<worksheet xmlns="{MAIN_NS}">{sheet_data}</worksheet>'
        )
        state = f'state="{states[name]}"' if states and name in states else ""
        sheet_tags.append(
            f'<sheet name={quoteattr(name)} sheetId="{i + 1}" {state} r:id="tab{i}"/>'
        )
        rels.append((f"tab{i}", "worksheet", part_path))
    rels.append(("strings", "sharedStrings", "sharedStrings.xml"))
    rels.append(("css", "styles", "/xl/styles.xml"))

    def render_relationships(entries: list[tuple[str, str, str]]) -> str:
        xml = (
            f'<Relationship Id="{i}" Type="{OFFICE_NS}/{k}" Target="{t}"/>'
            for i, k, t in entries
        )
        return f'<Relationships xmlns="{PACKAGE_NS}">{"".join(xml)}</Relationships>'

    format_ids = [f if isinstance(f, int) else 164 + i for i, f in enumerate(formats)]
    custom_formats = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(code)}/>'
        for format_id, code in zip(format_ids, formats)
        if isinstance(code, str)
    )
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in format_ids)
    return parts | {
        "_rels/.rels": render_relationships(
            [("book", "officeDocument", "xl/workbook.xml")]
        ),
        "docProps/app.xml": f"<Properties>{note}</Properties>",
        "xl/workbook.xml": f"""<workbook xmlns="{MAIN_NS}" xmlns:r="{OFFICE_NS}">
            <workbookPr date1904="{int(date1904)}"/>
            <sheets>{"".join(sheet_tags)}</sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": render_relationships(rels),
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{"".join(shared_strings)}</sst>',
        "xl/styles.xml": f"""<styleSheet xmlns="{MAIN_NS}"><numFmts>{custom_formats}</numFmts>
            <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
            <cellXfs>{styles}</cellXfs></styleSheet>""",
    }


def build_workbook(sheets: dict[str, list | dict | str], **options) -> bytes:
    return zip_parts(build_workbook_parts(sheets, **options))
