"""Sheet scan: decode workbooks in parallel into blocks of rows.

A block is one Spark row that holds consecutive sheet rows, the sheet's header and the file's
passthrough columns, such as its feed's settings. Header logic therefore runs once per block, and
decoded rows never have to be joined back to their file. Every scanned sheet has a block 0, even if
it is empty or unreadable.

================  ==========================================================================
``sheet_name``    the sheet's name
``tab_no``        its 1-based position in the workbook; ``visibility`` says if it is hidden
``fault``         ``unreadable`` or ``no_sheet``, with details in ``reason``; null otherwise
``header``        text values of the region's first row, up to the last non-empty cell
``cells_outside`` the number of non-empty cells outside the region
``block_no``      0, 1, ... within the sheet
``rows``          ``(row_no, cells)`` for each non-empty row, including the header row
================  ==========================================================================

``cells`` maps the 1-based column number within the region to its cell. The map is sparse, holding
only non-empty cells, so a value far to the right costs no more than any other.
"""

from __future__ import annotations

import re
from functools import partial
from itertools import chain, islice, product
from string import ascii_uppercase
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetdock.sources import packed, xlsx

cloudpickle.register_pickle_by_value(packed)
cloudpickle.register_pickle_by_value(xlsx)

UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"

_CELL_DETAILS_TYPE = (
    "struct<text: string, number: double, format_id: int, format_code: string, error: string,"
    " has_formula: boolean, has_result: boolean>"
)
_BLOCK_SCHEMA = (
    "sheet_name string, tab_no int, visibility string, fault string, reason string,"
    " header array<string>, cells_outside bigint, block_no int,"
    " rows array<struct<row_no: int, cells: map<int, {cell}>>>"
)


class Region(NamedTuple):
    """A rectangular cell range with inclusive bounds. Its first row is the header."""

    first_row: int
    first_col: int
    last_row: int
    last_col: int

    @classmethod
    def parse(cls, cell_range: str) -> Region:
        """Parse a range in A1 notation, such as ``B1:D51``."""
        cell_pattern = r"\$?([A-Za-z]{1,3})\$?([1-9][0-9]*)"
        match = re.fullmatch(f"{cell_pattern}:{cell_pattern}", cell_range)
        if not match:
            raise ValueError(f"{cell_range!r} is not a cell range like 'B1:D51'.")
        first_col, last_col = sorted(map(xlsx.column_number, match.group(1, 3)))
        first_row, last_row = sorted(map(int, match.group(2, 4)))
        return cls(first_row, first_col, last_row, last_col)

    @property
    def width(self) -> int:
        return self.last_col - self.first_col + 1

    @property
    def column_letters(self) -> list[str]:
        labels_by_length = (
            product(ascii_uppercase, repeat=length) for length in (1, 2, 3)
        )
        region_labels = islice(
            chain.from_iterable(labels_by_length), self.first_col - 1, self.last_col
        )
        return ["".join(letters) for letters in region_labels]

    def __str__(self) -> str:
        first = self.column_letters[0]
        last = self.column_letters[-1]
        return f"{first}{self.first_row}:{last}{self.last_row}"

    @property
    def header_only(self) -> Region:
        return self._replace(last_row=self.first_row)


# The cell range that a load reads.
LOAD_RANGE = "A1:JZ20000"
LOAD_REGION = Region.parse(LOAD_RANGE)
WHOLE_SHEET = Region(1, 1, 2**31 - 1, xlsx.column_number("ZZZ"))


def scan_blocks(
    files: DataFrame,
    region: Region = LOAD_REGION,
    detailed: bool = False,
    faults: bool = True,
) -> DataFrame:
    """Decode rows with ``sheet_name`` and ``content`` into blocks; a null name selects all sheets.

    Cells are strings or, if ``detailed`` is set, structs that also hold the stored number, its
    format, any error value and formula flags. All other columns are passed through to each block.
    If ``faults`` is false, sheets that can't be read produce no block.

    Files are decoded in their current partitions; the file store distributes them evenly.
    """
    spark = files.sparkSession
    block_schema = StructType.fromDDL(
        _BLOCK_SCHEMA.format(cell=_CELL_DETAILS_TYPE if detailed else "string")
    )
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    decode = partial(
        xlsx.decode,
        block_schema=to_arrow_schema(block_schema, prefers_large_types=use_large_types),
        bounds=tuple(region),
        detailed=detailed,
        faults=faults,
    )
    passthrough_fields = [
        field for field in files.schema if field.name not in ("sheet_name", "content")
    ]
    return files.mapInArrow(
        decode, StructType(passthrough_fields + block_schema.fields)
    )
