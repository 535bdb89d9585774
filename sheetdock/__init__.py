"""Ingest spreadsheets from many feeds into warehouse tables with Spark."""

from sheetdock.plans.staged_loads import stage_feeds, stage_sheet
from sheetdock.session import build_session
from sheetdock.sources.files import FileTable, FolderTree
from sheetdock.sources.layouts import stage_layouts
from sheetdock.sources.spreadsheet import WorkbookError, read_sheet
from sheetdock.warehouse import Warehouse
from sheetdock.warehouse.scripts import ScriptError, run_script

__all__ = [
    "FileTable",
    "FolderTree",
    "ScriptError",
    "Warehouse",
    "WorkbookError",
    "build_session",
    "read_sheet",
    "run_script",
    "stage_feeds",
    "stage_layouts",
    "stage_sheet",
]
