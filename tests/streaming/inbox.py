"""Landing directory where tests write input files for streaming jobs."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq

from marketlens.sources.schema import TABLES
from tests.builders import arrow_table
from tests.support import collect_rows


class Inbox:
    def __init__(self, landing_dir):
        self.path = str(landing_dir)
        for name in TABLES:
            (landing_dir / name).mkdir(parents=True)

    def land(self, **tables):
        for name, rows in tables.items():
            temp_file = Path(self.path, name, f".{uuid.uuid4().hex}")
            pq.write_table(arrow_table(name, rows), temp_file)
            temp_file.rename(temp_file.with_name(f"{temp_file.name[1:]}.parquet"))

    def deliver(self, job, **tables):
        self.land(**tables)
        job.catch_up(self.path)
        return collect_rows(job.result())
