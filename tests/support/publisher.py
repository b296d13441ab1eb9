"""A minimal fake publisher whose catalog and files tests can modify between runs."""

import json
from dataclasses import dataclass, field
from pathlib import Path

from tests.support.files import (
    NumberCell,
    landed,
    make_catalog_entry,
    member,
    make_workbook,
)
from tests.support.tables import records, write_tables

ROUTES = records(
    "route_id route_short_name route_type", ("a", "1", "3"), ("b", " 2", "3")
)
TRIPS = records("route_id trip_id", ("a", "a1"), ("a", "a2"), ("b", "b1"))
STOPS = records("stop_id stop_name", ("x", "Elm St"))
STOP_TIMES = records(
    "trip_id stop_id stop_sequence",
    ("a1", "x", "1"),
    ("a1", "y", "2"),
    ("a2", "x", "1"),
    ("b1", "x", "1"),
)


def first_edition() -> dict[str, bytes]:
    return {
        "feed/routes.txt": member("routes", ROUTES),
        "feed/trips.txt": member("trips", TRIPS),
        "feed/stops.txt": member("stops", STOPS),
        "feed/stop_times.txt": member("stop_times", STOP_TIMES),
        "feed/agency.txt": b"agency_id\n1\n",
        "2023/log.xlsx": make_workbook(
            {1: ["Route", "Min Delay"], 2: [NumberCell("1"), NumberCell("30")]}
        ),
        "2024/log 1+2.csv": b"Date,Line,Delay\n2024-01-02,1 ELM,10\n1/3/2024,9,5\n",
    }


@dataclass
class FakePublisher:
    """An in-memory publisher. `files` maps `<resource>/<name>` to the file's content."""

    files: dict[str, bytes] = field(default_factory=first_edition)

    @property
    def catalog(self) -> list[dict]:
        return [
            make_catalog_entry("feed", "gtfs", 0, "Schedule", "ZIP"),
            make_catalog_entry("2023", "delay", 0, "bus-delay-data-2023", "XLSX"),
            make_catalog_entry("2024", "delay", 1, "bus-delay-data-2024", "CSV"),
        ]

    def landed_files(self, dataset: str) -> list[dict]:
        files = (
            landed(*path.split("/"), content) for path, content in self.files.items()
        )
        return [
            file
            for file in files
            if (file["resource_id"] == "feed") == (dataset == "gtfs")
        ]

    def pack_into(self, data_dir: Path) -> str:
        return write_tables(
            data_dir,
            catalog_resources=self.catalog,
            feed_files=self.landed_files("gtfs"),
            delay_files=self.landed_files("delay"),
        )

    def download_to(self, landing_dir: Path) -> str:
        for dataset in ("gtfs", "delay"):
            for file in self.landed_files(dataset):
                path = (
                    landing_dir
                    / dataset
                    / f"resource_id={file['resource_id']}"
                    / file["file_name"]
                )
                path.parent.mkdir(parents=True, exist_ok=True)
                path.write_bytes(file["content"])
            entries = [entry | {"id": entry["resource_id"]} for entry in self.catalog]
            resources = [entry for entry in entries if entry["dataset"] == dataset]
            (landing_dir / f"{dataset}.json").write_text(
                json.dumps({"result": {"resources": resources}})
            )
        return str(landing_dir)
