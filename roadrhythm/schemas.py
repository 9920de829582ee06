"""Input table schemas and mappings from source file headers to column names."""

from collections.abc import Mapping

MOVEMENTS = ("go", "right", "left")
VEHICLE_CLASSES = ("bike", "car", "suv", "van", "truck", "bus")
COUNTERS = tuple(
    f"{movement}_{vehicle_class}"
    for movement in MOVEMENTS
    for vehicle_class in VEHICLE_CLASSES
)
COUNTER_COLUMNS = dict.fromkeys(COUNTERS, "bigint")

# Only columns used by at least one job. In particular, the camera master's address and login
# fields are never read.
TABLES: dict[str, dict[str, str]] = {
    "camera_log": {
        "camera_id": "string",
        "ts": "timestamp_ntz",
        **COUNTER_COLUMNS,
        "loaded_at": "timestamp_ntz",
    },
    "camera_master": {
        "camera_id": "string",
        "intersection_id": "bigint",
        "etl_date": "string",
    },
    "approach_volume": {
        "intersection_id": "bigint",
        "direction": "string",
        "ts": "timestamp_ntz",
        "volume": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    "area_map": {"intersection_id": "bigint", "area_id": "bigint"},
    "probe_passage": {
        "src_file": "string",
        "src_row": "bigint",
        "registered_raw": "string",
        "vehicle_id": "string",
        "from_spot": "string",
        "to_spot": "string",
        "departed_raw": "string",
        "arrived_raw": "string",
        "travel_seconds": "bigint",
        "status_code": "int",
    },
    "corridor_spot": {"corridor_id": "bigint", "spot": "string"},
    "corridor_section": {
        "corridor_id": "bigint",
        "section_order": "bigint",
        "from_spot": "string",
        "to_spot": "string",
    },
    "holiday_calendar": {"date": "date"},
    "probe_workbook": {"file_name": "string", "content": "binary"},
    "csv_delivery": {"file_name": "string", "feed": "string", "content": "string"},
}

# Ingestion metadata columns. The planning jobs do not require them.
OPTIONAL_COLUMNS = ("loaded_at", "etl_date")

# Header-to-column mappings for the four CSV feeds.
CSV_HEADERS: dict[str, dict[str, str]] = {
    "camera_log": {
        "REG_DT": "ts",
        "CCTV_ID": "camera_id",
        **{counter.upper(): counter for counter in COUNTERS},
    },
    "camera_master": {"CCTV_ID": "camera_id", "CRSRD_ID": "intersection_id"},
    "approach_volume": {
        "REG_DT": "ts",
        "CRSRD_ID": "intersection_id",
        "DIR": "direction",
        "TRF": "volume",
    },
    "area_map": {"CRSRD_ID": "intersection_id", "SA": "area_id"},
}

# Plan and profile file headers, in the order that existing downstream tools expect.
CLASSIC_PLAN_HEADERS = {
    "day_type": "DAY",
    "hour": "HOUR",
    "minute": "MINUTE",
    "period": "TOD",
}
CLASSIC_PROFILE_HEADERS = {
    "period": "TOD",
    "mean_total": "TOTAL_TRF",
    "day_type": "DAY",
}
CLASSIC_AREA_PLAN_HEADERS = {
    "day_type": "DOW",
    "hour": "HOUR",
    "period": "TOD_PLAN",
    "area_id": "SA",
}

# Sentinel values for missing counts in the CSV feeds.
MISSING_COUNT_MARKERS = ("", "N/A", "inf")

# Passage sheet name and header-to-column mapping for roadside-reader workbooks.
PASSAGE_SHEET = "RSE"
PASSAGE_HEADERS = {
    "등록_시각": "registered_raw",
    "OBE_ID": "vehicle_id",
    "전 RSE ID": "from_spot",
    "현재 RSE ID": "to_spot",
    "전 수집 일자": "departed_raw",
    "현재 수집 일자": "arrived_raw",
    "전-현재 통과시간(초)": "travel_seconds",
    "전-현재 처리에러코드": "status_code",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
