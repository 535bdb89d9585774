"""Row builders for small test feeds that share a sheet layout. All addresses are fictitious."""

from datetime import UTC, datetime

from sheetdock.sources.layouts import StageColumn, StageLayout
from tests.books import build_workbook

SALES = StageLayout(
    "sales", (StageColumn("n", "int"), StageColumn("country", "string", True))
)
COSTS = StageLayout(
    "costs", (StageColumn("n", "int"), StageColumn("country", "string"))
)


def feed(feed_id: int, target: str = "sales", script: str | None = None) -> tuple:
    source_config = (f"/in/{feed_id}", "*.xlsx", "Data", "No,Land")
    recipients = ("Ann@example.com", "ann@example.com, bo@example.com")
    return (
        feed_id,
        "prd",
        "prd",
        *source_config,
        target,
        script or f"{target}.sql",
        *recipients,
    )


def sheet(*rows: list) -> bytes:
    return build_workbook({"Data": [["Land", "No."], *rows]})


def make_delivery_file(
    file_id: int, feed_id: int, day: int, *numbers: int, content: bytes = b""
) -> tuple:
    """Build a delivery dated `day` in January 2024. Content defaults to one row per number."""
    modified_at = datetime(2024, 1, day, tzinfo=UTC)
    content = content or sheet(*(["IN", number] for number in numbers))
    return file_id, f"/in/{feed_id}", f"f{file_id}.xlsx", modified_at, content
