"""Build small landing zones from Python rows, for tests.

Every row here is made up for the tests: invented countries (codes starting with X),
invented places and invented figures.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc

FETCH_LOG = pa.schema(
    [
        ("fetch_id", pa.int64()),
        ("country", pa.string()),
        ("dataset", pa.string()),
        ("file_name", pa.string()),
        ("url", pa.string()),
        ("attempt", pa.int32()),
        ("requested_at", pa.timestamp("us", tz="UTC")),
        ("http_status", pa.int32()),
        ("landed_at", pa.timestamp("us", tz="UTC")),
        ("error", pa.string()),
    ]
)
POPULATION_LINES = pa.schema([("line_id", pa.int64()), ("fetch_id", pa.int64()), ("line_no", pa.int32()), ("line", pa.string())])
SECTOR_ROWS = pa.schema(
    [("row_id", pa.int64()), ("fetch_id", pa.int64()), ("line_no", pa.int32())]
    + [(c, pa.string()) for c in ("provincias", "sector", "periodo", "total")]
)
DEATH_ROWS = pa.schema(
    [("row_id", pa.int64()), ("fetch_id", pa.int64()), ("line_no", pa.int32())]
    + [(c, pa.string()) for c in ("causa", "sexo", "provincias", "periodo", "total")]
)
TERRITORY_ROWS = pa.schema(
    [("row_id", pa.int64())] + [(c, pa.string()) for c in ("country", "codauto", "codauto_name", "cpro", "cpro_name")]
)


class LandingBuilder:
    def __init__(self):
        self.fetches, self.lines, self.sector, self.deaths, self.territory = [], [], [], [], []

    def fetch(self, fetch_id, country, dataset, file_name, day, status=200, attempt=1, error=None, landed_after_s=5):
        req = dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(days=day)
        landed = req + dt.timedelta(seconds=landed_after_s) if status == 200 else None
        self.fetches.append(
            (fetch_id, country, dataset, file_name, f"https://example.invalid/{country}/{file_name}", attempt, req, status, landed, error)
        )
        return fetch_id

    def population(self, fetch_id, lines):
        for i, line in enumerate(lines, start=1):
            self.lines.append((len(self.lines) + 1, fetch_id, i, line))

    def sector_file(self, fetch_id, rows):
        for i, r in enumerate(rows, start=2):
            self.sector.append((len(self.sector) + 1, fetch_id, i, *r))

    def deaths_file(self, fetch_id, rows):
        for i, r in enumerate(rows, start=2):
            self.deaths.append((len(self.deaths) + 1, fetch_id, i, *r))

    def territory_file(self, country, rows):
        for r in rows:
            self.territory.append((len(self.territory) + 1, country, *r))

    def write(self, folder: str, single_files: bool = True) -> str:
        os.makedirs(folder, exist_ok=True)
        for name, schema, rows in (
            ("fetch_log", FETCH_LOG, self.fetches),
            ("population_lines", POPULATION_LINES, self.lines),
            ("sector_rows", SECTOR_ROWS, self.sector),
            ("death_rows", DEATH_ROWS, self.deaths),
            ("territory_rows", TERRITORY_ROWS, self.territory),
        ):
            cols = list(zip(*rows)) if rows else [[] for _ in schema]
            table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(schema, cols)}, schema=schema)
            pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
        return folder
