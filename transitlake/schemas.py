"""Explicit schemas for the landing inputs and the bronze layer. Schema inference is never used."""

# Columns of the four GTFS files that are loaded, in file order.
FEED_COLUMNS = {
    "routes": (
        "route_id",
        "agency_id",
        "route_short_name",
        "route_long_name",
        "route_desc",
        "route_type",
        "route_url",
        "route_color",
        "route_text_color",
    ),
    "trips": (
        "route_id",
        "service_id",
        "trip_id",
        "trip_headsign",
        "trip_short_name",
        "direction_id",
        "block_id",
        "shape_id",
        "wheelchair_accessible",
        "bikes_allowed",
    ),
    "stops": (
        "stop_id",
        "stop_code",
        "stop_name",
        "stop_desc",
        "stop_lat",
        "stop_lon",
        "zone_id",
        "stop_url",
        "location_type",
        "parent_station",
        "stop_timezone",
        "wheelchair_boarding",
    ),
    "stop_times": (
        "trip_id",
        "arrival_time",
        "departure_time",
        "stop_id",
        "stop_sequence",
        "stop_headsign",
        "pickup_type",
        "drop_off_type",
        "shape_dist_traveled",
    ),
}

# The ten source columns of a delay record, each mapped to its published header aliases.
DELAY_HEADERS = {
    "report_date": ("date", "report date"),
    "route": ("route", "line"),
    "time": ("time",),
    "day": ("day",),
    "location": ("location", "station"),
    "incident": ("incident", "code"),
    "min_delay": ("delay", "min delay"),
    "min_gap": ("gap", "min gap"),
    "direction": ("direction", "bound"),
    "vehicle": ("vehicle",),
}
DELAY_COLUMNS = tuple(DELAY_HEADERS)
DELAY_LINEAGE = ("_year", "_source_file", "_resource_last_modified")


def _string_columns_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{column} string" for column in columns)


CATALOG = (
    "resource_id string, dataset string, pos int, name string, format string, url string, "
    "last_modified string"
)
# A large file spans several rows, each with its offset and the whole file's checksum and size.
PIECE = "struct<start:bigint,skipped:bigint,checksum:string,size:bigint>"
FEED_FILES = (
    f"path string, resource_id string, file_name string, content binary, piece {PIECE}"
)
DELAY_FILES = f"path string, resource_id string, content binary, piece {PIECE}"
RESOURCE = (
    "dataset string, year int, resource_id string, name string, format string, url string, "
    "last_modified string"
)
RAW_FEED = {
    table: f"{_string_columns_ddl(columns)}, _ingested_at timestamp"
    for table, columns in FEED_COLUMNS.items()
}
RAW_DELAY = (
    f"{_string_columns_ddl(DELAY_COLUMNS)}, _year int, _source_file string, "
    "_resource_last_modified string, _ingested_at timestamp"
)
INGESTION_LOG = (
    "id bigint, dataset string, resource_id string, resource_name string, source_url string, "
    "last_modified timestamp, checksum string, rows_loaded bigint, status string, "
    "loaded_at timestamp"
)

# A resource can have many files, so each stored delay row also records its source path.
BRONZE = {
    **RAW_FEED,
    "delay": f"{RAW_DELAY}, _source_path string",
    "ingestion_log": INGESTION_LOG,
}
