"""Reference parser for sheet exports, built on Python's csv module and used to verify the Spark jobs."""

import csv
import io
import re
from dataclasses import dataclass
from datetime import datetime

from caderneta.functions.csv_text import MISSING_VALUE_TOKENS
from caderneta.sources.tables import REQUIRED_COLUMNS, TAB_COLUMNS
from tests.made_up import BYTE_ORDER_MARK
from tests.support import read_table_rows


class Document:
    def __init__(self, text: str | None):
        lines = list(
            io.StringIO((text or "").removeprefix(BYTE_ORDER_MARK), newline="\n")
        )
        reader = csv.reader(lines)
        records = []
        start_line = 0
        for fields in reader:
            raw_record, start_line = (
                "".join(lines[start_line : reader.line_num]),
                reader.line_num,
            )
            if raw_record.strip(" \t\r\n"):
                records.append(
                    (fields, raw_record.removesuffix("\n").removesuffix("\r"))
                )
        header = records[0][0] if records else []
        self.header = [name.encode().lower().decode() for name in header]
        self.usable = bool(header) and "<!DOCTYPE" not in header[0]
        data = records[1:] if self.usable else []
        self.kept = [fields for fields, _ in data if len(fields) <= len(header)]
        self.rejected = [
            (len(header), len(fields), raw_record)
            for fields, raw_record in data
            if len(fields) > len(header)
        ]
        self.verdict = (
            ("ok" if self.kept else "empty")
            if self.usable
            else ("html" if header else "no_header")
        )

    def rows(self, columns: tuple[str, ...]) -> list[tuple]:
        indices = [
            self.header.index(name) if name in self.header else len(self.header)
            for name in columns
        ]
        padded_rows = [
            [fields[index] if index < len(fields) else "" for index in indices]
            for fields in self.kept
        ]
        return [
            tuple(None if cell in MISSING_VALUE_TOKENS else cell for cell in row)
            for row in padded_rows
        ]


@dataclass
class Export:
    id: int
    business: int
    tab: str
    time: datetime
    document: Document

    @property
    def labels(self) -> tuple:
        return self.id, self.business, self.tab

    @property
    def missing(self) -> list[str]:
        required = REQUIRED_COLUMNS.get(self.tab, ()) if self.document.usable else ()
        return [name for name in required if name not in self.document.header]

    def rows(self) -> list[tuple]:
        return self.document.rows(TAB_COLUMNS[self.tab])


def read(data_dir: str) -> list[Export]:
    """Read all exports, ordered from oldest to newest."""
    exports = [
        Export(*metadata, Document(text))
        for *metadata, text in read_table_rows(data_dir, "sheet_exports")
    ]
    return sorted(exports, key=lambda export: (export.time, export.id))


def latest(exports: list[Export]) -> dict[tuple[int, str], Export]:
    return {(export.business, export.tab): export for export in exports}


def load_statuses(exports: list[Export]) -> list[tuple]:
    latest_exports, statuses = latest(exports), []
    for business_id in {export.business for export in exports}:
        aborted = False
        for tab in TAB_COLUMNS:
            export = latest_exports.get((business_id, tab))
            if aborted or not export or not export.document.usable:
                statuses.append(
                    (
                        business_id,
                        tab,
                        export and export.id,
                        "skipped" if aborted else "failed",
                        None,
                    )
                )
                aborted = True
            else:
                statuses.append(
                    (
                        business_id,
                        tab,
                        export.id,
                        "loaded" if export.rows() else "empty",
                        len(export.rows()),
                    )
                )
    return statuses


def is_time(text: str) -> bool:
    match = re.fullmatch(
        r"\s*(\d\d?)/(\d\d?)/(\d{1,4})\s+(\d\d?):(\d\d?):(\d\d?)\s*", text, re.ASCII
    )
    if not match:
        return False
    day, month, year, *time_parts = map(int, match.groups())
    try:
        datetime(year, month, day, *time_parts)
    except ValueError:
        return False
    return True
