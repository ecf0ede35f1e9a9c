"""Tables that jobs write, opened again by name; CSV files loaded into tables."""

import datetime as dt
import os
import tempfile
from shelfwise.plans import jobs
from shelfwise.sources.tables import read_table


def test_posting_again_changes_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = sorted(map(tuple, jobs.post_desk_requests(spark, folder).collect()), key=str)
    assert sorted(map(tuple, jobs.post_desk_requests(spark, folder).collect()), key=str) == first


def _file(folder, name, text):
    os.makedirs(f"{folder}/{name}.csv", exist_ok=True)
    with open(f"{folder}/{name}.csv/part-0", "w", newline="") as f:
        f.write(text)
