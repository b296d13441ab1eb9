"""Versioned manifests that map each table to its data folders.

A release is a small JSON manifest, and the highest-numbered one is current. Manifests are created
atomically, so any number of tables can switch to new folders in a single commit.
"""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, field

from transitlake.errors import MissingStage
from transitlake.storage.folders import Folder

YEAR_FOLDER = "of_year"
TABLE_FOLDER = "of_table"


@dataclass
class StoredTable:
    """A table's data `folders`, each with its partition year if any, and writer-supplied metadata.

    Paths within the warehouse are relative to its root, so it can be copied or mounted elsewhere.
    `sources` holds the fingerprints of the files that a year, or the whole table, was loaded from.
    `merged` holds the number of appends combined into each compacted write.
    """

    schema: str
    file_format: str = "parquet"
    year_column: str | None = None
    folders: dict[str, int | None] = field(default_factory=dict)
    marks: dict[str, int | str] = field(default_factory=dict)
    sources: dict[str, int | None] = field(default_factory=dict)
    merged: dict[str, int] = field(default_factory=dict)

    def writes(self) -> list[str]:
        """Return the distinct root paths of this table's writes, oldest first."""
        return list(dict.fromkeys(map(write_of, self.folders)))


@dataclass
class Release:
    """A snapshot of the warehouse's layers and tables, with tables keyed by `layer.table`."""

    number: int = 0
    layers: list[str] = field(default_factory=list)
    tables: dict[str, StoredTable] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Release:
        manifest = json.loads(text)
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return cls(manifest["number"], manifest["layers"], tables)

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1)

    def require_layer_of(self, name: str) -> None:
        if get_layer(name) not in self.layers:
            raise MissingStage(
                f"there is no {get_layer(name)} layer; run the ddl stage first"
            )

    def table(self, name: str) -> StoredTable:
        self.require_layer_of(name)
        if name not in self.tables:
            raise MissingStage(f"table {name} hasn't been built yet")
        return self.tables[name]

    def create(self, layers: Sequence[str], schemas: Mapping[str, str]) -> None:
        self.layers += [layer for layer in layers if layer not in self.layers]
        for name, schema in schemas.items():
            self.require_layer_of(name)
            self.tables.setdefault(name, StoredTable(schema))

    def drop(self, layers: Collection[str]) -> None:
        self.layers = [layer for layer in self.layers if layer not in layers]
        self.tables = {
            name: table
            for name, table in self.tables.items()
            if get_layer(name) not in layers
        }


def get_layer(name: str) -> str:
    return name.partition(".")[0]


def write_of(path: str) -> str:
    """Return a write's root path by stripping any trailing year or table partition folder."""
    return re.sub(rf"/({YEAR_FOLDER}|{TABLE_FOLDER})=[^/]*$", "", path)


class Releases:
    """A commit log of release manifests stored in one folder."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._lock = threading.RLock()
        names = [name for name in folder.names() if name.endswith(".json")]
        self._known = (
            Release.from_json(folder.read_text(names[-1])) if names else Release()
        )

    def newest(self) -> Release:
        """Return the latest release committed by any process."""
        with self._lock:
            while self._folder.has(name := _file_name(self._known.number + 1)):
                self._known = Release.from_json(self._folder.read_text(name))
            return self._known

    def update(self, update_fn: Callable[[Release], object]) -> None:
        """Apply `update_fn` to a copy of the latest release and commit it, retrying on conflict."""
        with self._lock:
            while True:
                candidate = deepcopy(self.newest())
                update_fn(candidate)
                if candidate == self._known:
                    return
                candidate.number += 1
                if self._folder.create_text(
                    _file_name(candidate.number), candidate.to_json()
                ):
                    self._known = candidate
                    return


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
