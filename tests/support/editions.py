"""Two versions of messy synthetic data: an older one already loaded and a newer one just landed.

One archive is deliberately corrupt, and one superseded log contains unparseable values.
"""

import hashlib
import random
from datetime import UTC, datetime
from itertools import batched

from tests.support.files import make_csv, landed, make_catalog_entry, make_workbook
from tests.support.messy import make_messy_tables
from tests.support.tables import LOADED_AT
from transitlake.schemas import DELAY_HEADERS, FEED_COLUMNS

CATALOG = [
    make_catalog_entry("feed", "gtfs", 0, "Schedule", "zip"),
    make_catalog_entry("draft", "gtfs", 1, "Draft", "ZIP"),
    make_catalog_entry("mirror", "gtfs", 2, None, "ZIP"),
    make_catalog_entry("superseded", "delay", 0, "bus-delay-data-2024", "CSV"),
    make_catalog_entry("emptied", "delay", 1, "Bus Delay Data since 2025.csv", "CSV"),
    make_catalog_entry("workbooks", "delay", 2, "bus-delay-data-2023", "xlsx"),
    make_catalog_entry("republished", "delay", 3, "BUS-DELAY-DATA-2024", None),
]

# Valid values for the columns that the silver layer casts.
_PARSEABLE_VALUES = {
    "direction_id": [None, "", "0", " 1"],
    "stop_sequence": [None, "0", "1", " 1", "+2", "03"],
    "report_date": [None, "2023-12-31 00:00:00", "1/2/2024", "3-Jan-24"],
    "min_delay": [None, "0", " 5", "-3", "999"],
    "min_gap": [None, "10"],
    "vehicle": [None, "0", "1204"],
}


def make_messy_editions(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    messy_tables = make_messy_tables(seed)
    old_tables = {
        name: _make_parseable_rows(rng, rows) for name, rows in messy_tables.items()
    }
    new_tables = {
        name: rng.sample(old_tables[name], len(rows) * 4 // 5)
        + _make_parseable_rows(rng, rows[: len(rows) // 8])
        for name, rows in make_messy_tables(seed + 1).items()
    }
    feed_files = [
        landed(
            "feed",
            f"{part}/{table}.txt",
            make_csv(rng, _to_rows_with_header(columns, rows)),
        )
        for table, columns in FEED_COLUMNS.items()
        for part, rows in enumerate(batched(new_tables[f"raw_{table}"], 100))
    ]
    feed_files += [
        landed("draft", f"{table}.txt", content)
        for table, content in zip(
            FEED_COLUMNS, [b"h\n\xff", b'h\n"open', b"h\n1,2", b"h\n"]
        )
    ]
    delay_files = _make_delay_files(
        rng, new_tables["raw_delay"], unreadable=messy_tables["raw_delay"][:200]
    )
    return old_tables | {
        "catalog_resources": CATALOG,
        "feed_files": feed_files,
        "delay_files": delay_files,
        "ingestion_log": _make_ingestion_log(
            [file for file in delay_files if ".xlsx" in file["path"]]
        ),
    }


def _make_parseable_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    typed_columns = [column for column in _PARSEABLE_VALUES if column in rows[0]]
    valid_rows = [
        row
        | {column: rng.choice(_PARSEABLE_VALUES[column]) for column in typed_columns}
        for row in rows
    ]
    return valid_rows + rng.choices(valid_rows, k=len(valid_rows) // 8)


def _to_rows_with_header(columns: tuple[str, ...], rows: list[dict]) -> list[list]:
    return [list(columns), *([row.get(column) for column in columns] for row in rows)]


def _make_delay_files(
    rng: random.Random, delays: list[dict], unreadable: list[dict]
) -> list[dict]:
    def apply_schema_drift(rows: list[dict]) -> list[list]:
        header, *body = _to_rows_with_header(
            rng.sample(list(DELAY_HEADERS), 9) + ["day"], rows
        )
        return [
            [*(rng.choice(DELAY_HEADERS[name]).title() for name in header), "Run"],
            *body,
        ]

    delays_by_year = {
        year: [row for row in delays if row["_year"] == year] for year in (2023, 2024)
    }
    sheets = (
        dict(enumerate(apply_schema_drift(delays_by_year[2023][part::2]), start=1))
        for part in range(2)
    )
    canonical_rows = [[aliases[0] for aliases in DELAY_HEADERS.values()], []]
    canonical_rows += _to_rows_with_header(
        tuple(DELAY_HEADERS), delays_by_year[2024][::2]
    )[1:]
    return [
        landed("superseded", "log.csv", make_csv(rng, apply_schema_drift(unreadable))),
        landed("emptied", "log.csv", make_csv(rng, apply_schema_drift([]))),
        landed("republished", "unchanged.csv", make_csv(rng, canonical_rows)),
        landed(
            "republished",
            "drifted.csv",
            make_csv(rng, apply_schema_drift(delays_by_year[2024][1::2])),
        ),
        landed("workbooks", "inline.xlsx", make_workbook(next(sheets))),
        landed(
            "workbooks",
            "shared.xlsx",
            make_workbook(next(sheets), shared=True, after_notes=True),
        ),
    ]


def _make_ingestion_log(unchanged_files: list[dict]) -> list[dict]:
    """Build three entries per file, tied on `loaded_at`: a stale load, a current load and a skip."""
    last_modified = datetime.fromisoformat(CATALOG[0]["last_modified"]).replace(
        tzinfo=UTC
    )
    entries = (
        {
            "dataset": "delay",
            "resource_id": file["resource_id"],
            "resource_name": file["path"],
            "last_modified": last_modified,
            "checksum": hashlib.sha256(content).hexdigest(),
            "status": status,
            "loaded_at": LOADED_AT,
        }
        for file in unchanged_files
        for status, content in [
            ("loaded", b"other"),
            ("loaded", file["content"]),
            ("skipped", b""),
        ]
    )
    return [entry | {"id": entry_id} for entry_id, entry in enumerate(entries)]
