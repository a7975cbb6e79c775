"""Read table rows from an SQLite file through random access to its B-tree pages.

The SQLite library can only open a complete local file. Reading pages directly lets parallel tasks
each fetch their own part of a large layer from any storage backend.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

MAGIC = b"SQLite format 3\0"
FILE_HEADER_BYTES = 100
INTERIOR_PAGE, LEAF_PAGE = 5, 13
ENCODINGS = ("utf-8", "utf-8", "utf-16-le", "utf-16-be")

# SQLite serial types below 12: their sizes in bytes, and those that encode a constant or a double.
SERIAL_TYPE_SIZES = (0, 1, 2, 3, 4, 6, 8, 8, 0, 0, 0, 0)
SERIAL_TYPE_CONSTANTS = {0: None, 8: 0, 9: 1}
SERIAL_TYPE_DOUBLE = 7

SQL_TOKEN_PATTERN = re.compile(
    r"""(?s)--[^\n]*|/\*.*?\*/|("[^"]*"|'[^']*'|`[^`]*`|\[[^]]*]|\w+|[(),])"""
)
CONSTRAINT_KEYWORDS = ("constraint", "primary", "unique", "check", "foreign")


class Table(NamedTuple):
    """A table's root page, lowercase column names and optional rowid alias column (`key`)."""

    root: int
    columns: list[str]
    key: str | None = None


class SqliteFile:
    def __init__(self, source: pa.NativeFile):
        self.source = source
        header = source.read_at(FILE_HEADER_BYTES, 0)
        if not header.startswith(MAGIC):
            raise ValueError("this is no SQLite file")
        page_size, reserved_bytes, encoding = struct.unpack_from(
            ">H2xB35xI", header, len(MAGIC)
        )
        self.page_bytes = 65536 if page_size == 1 else page_size
        self.usable_bytes = self.page_bytes - reserved_bytes
        self.encoding = ENCODINGS[encoding]

    def table(self, name: str) -> Table | None:
        for entry in self.rows(Table(1, ["type", "name", "table", "root", "sql"])):
            if entry["type"] == "table" and entry["name"].lower() == name.lower():
                return _parse_create_table(entry["root"], entry["sql"])
        return None

    def leaves(self, table: Table) -> list[int]:
        """Return a table's leaf page numbers, reading only interior pages and the first leaf."""
        level = [table.root]
        while self._page(level[0])[1] == INTERIOR_PAGE:
            pages = map(self._page, level)
            level = [
                int.from_bytes(page[offset : offset + 4])
                for page, _, offsets in pages
                for offset in offsets
            ]
        return level

    def rows(self, table: Table, leaves: Iterable[int] | None = None) -> Iterator[dict]:
        """Yield rows, including `rowid`, from the given leaf pages (all by default)."""
        for page, _, offsets in map(
            self._page, self.leaves(table) if leaves is None else leaves
        ):
            for offset in offsets:
                n_bytes, offset = _read_varint(page, offset)
                rowid, offset = _read_varint(page, offset)
                values = self._values(self._payload(page, offset, n_bytes))
                row = dict.fromkeys(table.columns) | dict(zip(table.columns, values))
                yield row | {table.key or "rowid": rowid, "rowid": rowid}

    def _read(self, page_number: int) -> bytes:
        if not 0 < page_number * self.page_bytes <= self.source.size():
            raise ValueError("the file is cut short")
        return self.source.read_at(
            self.usable_bytes, (page_number - 1) * self.page_bytes
        )

    def _page(self, page_number: int) -> tuple[bytes, int, tuple[int, ...]]:
        """Return a page's bytes, its type, and the offsets of its cells or child page pointers."""
        page = self._read(page_number)
        start = FILE_HEADER_BYTES if page_number == 1 else 0
        page_type, n_cells = struct.unpack_from(">B2xH", page, start)
        if page_type == LEAF_PAGE:
            return page, page_type, struct.unpack_from(f">{n_cells}H", page, start + 8)
        if page_type == INTERIOR_PAGE:
            return (
                page,
                page_type,
                (*struct.unpack_from(f">{n_cells}H", page, start + 12), start + 8),
            )
        raise ValueError(f"page {page_number} belongs to no ordinary table")

    def _payload(self, page: bytes, offset: int, n_bytes: int) -> bytes:
        """Read a cell's payload, using SQLite's formula for how much spills to overflow pages."""
        max_local = self.usable_bytes - 35
        min_local = (self.usable_bytes - 12) * 32 // 255 - 23
        if n_bytes <= max_local:
            return page[offset : offset + n_bytes]
        n_local = min_local + (n_bytes - min_local) % (self.usable_bytes - 4)
        end = offset + (n_local if n_local <= max_local else min_local)
        payload = bytearray(page[offset:end])
        next_pointer = page[end : end + 4]
        while len(payload) < n_bytes:
            overflow_page = self._read(int.from_bytes(next_pointer))
            next_pointer = overflow_page[:4]
            payload += overflow_page[4:]
        return bytes(payload[:n_bytes])

    def _values(self, record: bytes) -> Iterator:
        header_end, type_offset = _read_varint(record, 0)
        offset = header_end
        while type_offset < header_end:
            serial_type, type_offset = _read_varint(record, type_offset)
            data = record[
                offset : offset
                + (
                    SERIAL_TYPE_SIZES[serial_type]
                    if serial_type < 12
                    else (serial_type - 12) // 2
                )
            ]
            offset += len(data)
            if serial_type >= 12:
                yield data.decode(self.encoding, "replace") if serial_type % 2 else data
            elif serial_type == SERIAL_TYPE_DOUBLE:
                yield struct.unpack(">d", data)[0]
            else:
                yield SERIAL_TYPE_CONSTANTS.get(
                    serial_type, int.from_bytes(data, signed=True)
                )


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for end, byte in enumerate(data[offset : offset + 8], offset + 1):
        value = value << 7 | byte & 0x7F
        if byte < 0x80:
            return value, end
    value = value << 8 | data[offset + 8]
    return value - (value >> 63 << 64), offset + 9


def _parse_create_table(root_page: int, statement: str) -> Table:
    definitions, depth = [[]], 0
    for token in filter(None, SQL_TOKEN_PATTERN.findall(statement.lower())):
        depth += (token == "(") - (token == ")")
        if depth == 1 and token == ",":
            definitions.append([])
        elif depth == 1 and token not in "()":
            definitions[-1].append(token)
    column_defs = (
        tokens for tokens in definitions if tokens[0] not in CONSTRAINT_KEYWORDS
    )
    columns = {name.strip("\"'`[]"): spec for name, *spec in column_defs}
    rowid_aliases = (
        name
        for name, spec in columns.items()
        if spec[:1] == ["integer"] and "primary" in spec
    )
    return Table(root_page, list(columns), next(rowid_aliases, None))
