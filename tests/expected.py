"""Expected output of each job that reads workbooks, computed with the reference model."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from hashlib import sha256
from itertools import pairwise

from tests.books import letters
from tests.model import (
    LAST_COL,
    LAST_ROW,
    ReferenceModel,
    build_archive_name,
    convert,
    matches_pattern,
    is_deployed,
    resolve_selected_columns,
    find_sheet,
    tabs_of,
)

PROFIT_TARGET = "customer_profit"


def xlsx_scan(model: ReferenceModel):
    for feed, file, sheet in model.sheets():
        for row_no, cells in sheet.data_rows.items():
            yield feed.feed_id, file.file_id, row_no, tuple(cells)


def xlsx_text_cells(model: ReferenceModel):
    for file in model.drop_files:
        for sheet in tabs_of(file.content) or []:
            for position, text in sheet.cells.items():
                yield file.file_id, sheet.name, *position, text


def _iter_range_rows(sheet, last_row: int, columns: tuple[int, ...]):
    for row_no in {r for r, c in sheet.cells if 1 < r <= last_row and c in columns}:
        yield row_no, *(sheet.cells.get((row_no, col_no)) for col_no in columns)


def xlsx_sheet_select(model: ReferenceModel):
    for file in model.drop_files:
        if sheet := find_sheet(file.content, "Rates"):
            for row in _iter_range_rows(sheet, LAST_ROW, (1, 2, 3)):
                yield file.file_id, *row


def xlsx_cell_range(model: ReferenceModel):
    for feed, file, sheet in model.sheets():
        for row in _iter_range_rows(sheet, 51, (2, 3, 4)):
            yield feed.feed_id, file.file_id, *row


def xlsx_header_schema(model: ReferenceModel):
    for feed, file, sheet in model.sheets():
        for col_no, (raw, name) in enumerate(zip(sheet.header, sheet.names), 1):
            yield feed.feed_id, file.file_id, col_no, raw, name, sheet.keys.count(
                name.lower()
            ) > 1


def sheet_row_count(model: ReferenceModel):
    for feed in model.feeds:
        for file in model.deliveries(feed):
            sheet = find_sheet(file.content, feed.sheet_name)
            yield feed.feed_id, file.file_id, sheet and len(
                sheet.data_rows
            ), sheet and len(sheet.header)


def workbook_sheet_inventory(model: ReferenceModel):
    for file in model.drop_files:
        for sheet_no, sheet in enumerate(tabs_of(file.content) or [], 1):
            last_row = max((r for r, _ in sheet.cells), default=0)
            last_col = max((c for _, c in sheet.cells), default=0)
            yield file.file_id, sheet_no, sheet.name, sheet.visibility, len(
                sheet.cells
            ), last_row, last_col


def range_overflow_report(model: ReferenceModel):
    for feed, file, sheet in model.sheets():
        rows_below = [r for r, _ in sheet.cells if r > LAST_ROW]
        n_right = sum(r <= LAST_ROW and c > LAST_COL for r, c in sheet.cells)
        n_headerless = sum(c > len(sheet.header) for _, c in sheet.region)
        if rows_below or n_right or n_headerless:
            yield feed.feed_id, file.file_id, len(
                rows_below
            ), n_right, n_headerless, len(set(rows_below))


def formula_error_audit(model: ReferenceModel):
    for feed, file, sheet in model.sheets(newest_only=True):
        for row_no, col_no, *error_details in sheet.problems:
            if row_no <= LAST_ROW and col_no <= LAST_COL:
                yield feed.feed_id, file.file_id, f"{letters(col_no)}{row_no}", *error_details


def workbook_cast_rejects(model: ReferenceModel):
    for feed, file, sheet in model.sheets(newest_only=True):
        if model.fault(feed, file.content):
            continue
        for (_, col_no), column in zip(
            resolve_selected_columns(feed, sheet), model.columns(feed.target_table)
        ):
            for row_no, cells in sheet.data_rows.items():
                text = cells[col_no - 1]
                if text and convert(text, column.data_type) is None:
                    cell_key = (
                        feed.feed_id,
                        file.file_id,
                        f"{letters(col_no)}{row_no}",
                    )
                    yield *cell_key, column.column_name, column.data_type, text


def resolve_column_lists(model: ReferenceModel):
    for feed, _, sheet in model.sheets(newest_only=True):
        if len(set(sheet.keys)) == len(sheet.keys):
            target_columns = {
                c.ordinal: c.column_name for c in model.columns(feed.target_table)
            }
            for ordinal, selected_column in enumerate(
                resolve_selected_columns(feed, sheet), 1
            ):
                yield feed.feed_id, ordinal, *selected_column, target_columns.get(
                    ordinal
                )


def suggest_column_types(model: ReferenceModel):
    for feed, _, sheet in model.sheets(newest_only=True):
        for i, name in enumerate(sheet.names):
            texts = [
                cells[i] for cells in sheet.data_rows.values() if cells[i] is not None
            ]
            suggestion = (None, 0)
            candidates = (
                ("bigint", "double", "timestamp", "boolean", "string") if texts else ()
            )
            for data_type in candidates:
                cast_failures = sum(convert(text, data_type) is None for text in texts)
                if cast_failures * 10 <= len(texts):
                    suggestion = (data_type, cast_failures)
                    break
            yield feed.feed_id, i + 1, name, len(texts), *suggestion


def quarantine_workbooks(model: ReferenceModel):
    for feed in model.feeds:
        for file in model.deliveries(feed):
            if reason := model.fault(feed, file.content):
                missing_column = None
                if reason == "missing_column":
                    selected_columns = resolve_selected_columns(
                        feed, find_sheet(file.content, feed.sheet_name)
                    )
                    missing_column = next(
                        entry for entry, col_no in selected_columns if col_no is None
                    )
                yield feed.feed_id, file.file_id, reason, missing_column


def header_drift(model: ReferenceModel):
    for feed in model.feeds:
        sheets = [
            (f.file_id, find_sheet(f.content, feed.sheet_name))
            for f in model.deliveries(feed)
        ]
        for (new_id, new), (old_id, old) in pairwise(
            pair for pair in sheets if pair[1]
        ):
            for name in {*new.keys, *old.keys}:
                old_col, new_col = (
                    s.keys.index(name) + 1 if name in s.keys else None
                    for s in (old, new)
                )
                if old_col != new_col:
                    change = (
                        "added"
                        if old_col is None
                        else "removed" if new_col is None else "moved"
                    )
                    yield feed.feed_id, new_id, name, old_id, change, old_col, new_col


def resaved_unchanged_sheets(model: ReferenceModel):
    for feed in model.feeds:
        for file, archived_file in zip(
            model.deliveries(feed)[:1], model.archived(feed)
        ):
            new, old = (
                find_sheet(f.content, feed.sheet_name) for f in (file, archived_file)
            )
            if file.content == archived_file.content:
                comparison = ("same_bytes", 0)
            elif not (new and old):
                comparison = ("not_comparable", None)
            else:
                positions = {*new.region, *old.region}
                n_changed = sum(
                    new.region.get(p) != old.region.get(p) for p in positions
                )
                comparison = ("changed" if n_changed else "same_cells", n_changed)
            yield feed.feed_id, file.file_id, archived_file.archive_id, *comparison


def delivery_row_diff(model: ReferenceModel):
    for feed in model.feeds_of(PROFIT_TARGET):
        files = model.loadable(feed, model.deliveries(feed))[:2]
        if len(files) == 2:
            new, old = (
                Counter(model.staged(feed, file.content).values()) for file in files
            )
            for values in {*new, *old}:
                if new[values] != old[values]:
                    yield feed.feed_id, *values, old[values], new[values]


def sheet_to_stage(model: ReferenceModel):
    for feed, rows in model.newest_staged(PROFIT_TARGET):
        for row_no, values in rows.items():
            yield feed.feed_id, row_no, *values


def stage_all_targets(model: ReferenceModel):
    for target in {column.target_table for column in model.stage_columns}:
        rows_by_db = defaultdict(list)
        for feed, rows in model.newest_staged(target):
            rows_by_db[feed.db_prefix] += rows.values()
        for db_prefix, rows in rows_by_db.items():
            for i, column in enumerate(model.columns(target)):
                non_null = [row[i] for row in rows if row[i] is not None]
                yield db_prefix, target, column.column_name, len(rows), len(
                    non_null
                ), len({*non_null})


def promote_plan_unpivot(model: ReferenceModel):
    for feed, rows in model.newest_staged("volume_plan"):
        for row_no, (account_no, plan_year, *monthly_volumes) in rows.items():
            for month_no, volume in enumerate(monthly_volumes, 1):
                if volume is not None:
                    yield feed.feed_id, row_no, month_no, account_no, plan_year, volume


def promote_overhead_allocation(model: ReferenceModel):
    overhead = Counter()
    revenues = defaultdict(Counter)
    for feed, rows in model.newest_staged("overhead_cost"):
        for _, _, posted_at, amount, _, country in rows.values():
            if None not in (posted_at, amount, country):
                overhead[
                    feed.db_prefix, country, posted_at.date().replace(day=1)
                ] += amount
    for feed, rows in model.newest_staged(PROFIT_TARGET):
        for account_no, _, month, _, _, revenue, _, _, country in rows.values():
            if None not in (account_no, month, revenue):
                revenues[feed.db_prefix, country, month.replace(day=1)][
                    account_no
                ] += revenue
    for cost_pool, amount in overhead.items():
        positive_revenues = +revenues[cost_pool]
        for account_no, revenue in positive_revenues.items():
            share = Fraction(revenue) / Fraction(positive_revenues.total())
            yield *cost_pool, account_no, revenue, float(Fraction(amount) * share)
        if not positive_revenues:
            yield *cost_pool, None, None, float(amount)


def backfill_deliveries(model: ReferenceModel):
    for feed in model.feeds_of(PROFIT_TARGET):
        previous_content = None
        for file in reversed(model.loadable(feed, model.deliveries(feed))):
            if file.content != previous_content:
                for row_no, values in model.staged(feed, file.content).items():
                    yield feed.feed_id, file.file_id, row_no, file.modified_at.date(), *values
            previous_content = file.content


def restore_from_archive(model: ReferenceModel):
    for feed in model.feeds_of(PROFIT_TARGET):
        eligible_files = [
            f for f in model.archived(feed) if f.modified_at.date() <= date(2024, 1, 20)
        ]
        for archived_file in model.loadable(feed, eligible_files)[:1]:
            for row_no, values in model.staged(feed, archived_file.content).items():
                yield feed.feed_id, row_no, archived_file.archive_id, *values


def newest_loadable_rows(model: ReferenceModel):
    for feed in filter(is_deployed, model.feeds_of(PROFIT_TARGET)):
        for file in model.loadable(feed, model.deliveries(feed))[:1]:
            for row_no, values in model.staged(feed, file.content).items():
                yield feed.feed_id, row_no, file.file_id, *values


def ingest_workbooks(model: ReferenceModel):
    for feed, file, status, exit_code, row_count in model.runs():
        archive_name = (
            build_archive_name(feed, file.file_name) if status == "success" else None
        )
        run = (feed.feed_id, feed.env.upper(), "2024/01/31", file and file.file_id)
        yield *run, status, exit_code, row_count, archive_name


def ingest_profit_target(model: ReferenceModel):
    loaded = {
        feed.feed_id: rows
        for feed, rows in model.newest_staged(PROFIT_TARGET)
        if is_deployed(feed)
    }
    yield from (
        tuple(vars(row).values())
        for row in model.profit_facts
        if row.feed_id not in loaded
    )
    for feed_id, rows in loaded.items():
        yield from ((feed_id, *values, "etl") for values in rows.values())


def ingest_skip_unchanged(model: ReferenceModel):
    for feed, file, status, exit_code, row_count in model.runs():
        archived_file = next(iter(model.archived(feed)), None)
        if file and archived_file and file.content == archived_file.content:
            status = "already_processed"
            exit_code = 0
            row_count = None
        file_ids = (file and file.file_id, archived_file and archived_file.archive_id)
        label = "Failure" if exit_code else "Success"
        yield feed.feed_id, *file_ids, status, label, exit_code, row_count


def ingest_resume_after_stop(model: ReferenceModel):
    for feed, _, status, _, row_count in model.runs():
        succeeded = status == "success"
        yield feed.feed_id, status, row_count if succeeded else 0, int(succeeded), 1


def ingest_drain_backlog(model: ReferenceModel):
    for feed in model.feeds:
        files = model.deliveries(feed)
        status = "success"
        run_no = 0
        while status == "success":
            file, run_no = next(iter(files), None), run_no + 1
            status, _, row_count = model.outcome(feed, file and file.content)
            files = files[1:] if status == "success" else files
            yield feed.feed_id, run_no, file and file.file_id, status, row_count, len(
                files
            )


def land_and_ingest(model: ReferenceModel):
    base_paths = {feed.feed_id: feed.base_path for feed in model.feeds}
    valid_downloads = [
        d
        for d in model.downloads
        if d.http_status == 200 and d.body and d.feed_id in base_paths
    ]
    for feed in model.feeds:
        matching_downloads = [
            download
            for download in valid_downloads
            if base_paths[download.feed_id] == feed.base_path
            and not download.file_name.startswith(("~$", "_", "."))
            and matches_pattern(download.file_name, feed.file_pattern)
        ]
        latest = max(
            matching_downloads,
            key=lambda d: (d.fetched_at, d.download_id),
            default=None,
        )
        status, exit_code, row_count = model.outcome(feed, latest and latest.body)
        target_rows = row_count if status == "success" else 0
        yield feed.feed_id, latest and latest.download_id, status, exit_code, target_rows


def archive_loaded_sources(model: ReferenceModel):
    def build_row(archive_id, file_id, folder, name, file) -> tuple:
        return (
            archive_id,
            file_id,
            folder,
            name,
            file.modified_at,
            sha256(file.content).hexdigest(),
        )

    new_rows = {
        build_row(
            None,
            f.file_id,
            f"{feed.base_path}/archive",
            build_archive_name(feed, f.file_name),
            f,
        )
        for feed, f, status, _, _ in model.runs()
        if status == "success"
    }
    existing_rows = [
        build_row(f.archive_id, None, f.folder, f.file_name, f)
        for f in model.archive_files
    ]
    purged_folders = {row[2] for row in new_rows}
    for row in [*existing_rows, *new_rows]:
        if row[2] not in purged_folders or row[4].date() > date(2024, 1, 9):
            yield row


def daily_runs(model: ReferenceModel, missing_scripts: dict[date, set[str]]):
    for feed in model.feeds:
        loaded, target_rows = [], 0
        for day, targets_without_script in missing_scripts.items():
            available_files = (
                f for f in model.deliveries(feed) if f.modified_at.date() <= day
            )
            file = next((f for f in available_files if f not in loaded), None)
            status, exit_code, row_count = model.outcome(feed, file and file.content)
            if file and loaded and file.content == loaded[-1].content:
                status, exit_code = "already_processed", 0
            elif status == "success" and feed.target_table in targets_without_script:
                status, exit_code = "target_failed", 1
            elif status == "success":
                loaded, target_rows = [*loaded, file], target_rows + row_count
            yield feed.feed_id, day, file and file.file_id, status, exit_code, target_rows


def backlog_passes(model: ReferenceModel, broken_scripts: list[set[tuple[str, str]]]):
    for feed in model.feeds:
        pending_files = model.deliveries(feed)
        target_rows = 0
        for pass_no, failing_targets in enumerate(broken_scripts, 1):
            for files_loaded, file in enumerate([*pending_files, None]):
                status, exit_code, row_count = model.outcome(
                    feed, file and file.content
                )
                if (
                    status == "success"
                    and (feed.db_prefix, feed.target_table) in failing_targets
                ):
                    status, exit_code = "target_failed", 1
                if status != "success":
                    break
                target_rows += row_count
            pending_files = pending_files[files_loaded:]
            last_run = status, exit_code, file and file.file_id
            yield feed.feed_id, pass_no, *last_run, files_loaded, target_rows
