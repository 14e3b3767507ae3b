"""Tests that streaming results match batch results regardless of micro-batch boundaries, row order or restarts."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railgap.jobs import discover_jobs
from railgap.workspace import SharedPath, shared_folder
from tests.support import write_rows
from tests.town import api_page_row

STREAMED_TABLES = {
    "stream_page_ingest": ["api_pages"],
    "stream_fetch_outages": ["api_pages"],
    "stream_stop_demand": ["ridership"],
    "stream_zone_daily_population": ["living_population"],
    "stream_underserved_report": ["ridership", "living_population"],
}


def test_stream_detects_hourly_columns_and_cleans_up_scratch_files(spark, tmp_path):
    (tmp_path / "ridership.parquet").mkdir()
    for month in ("202501", "202502"):
        row = {
            "stops_id": "01",
            "use_ym": month,
            "rte_no": "7",
            "HR_4_GET_ON": 3.0,
            "HR_4_GET_OFF": 4.0,
        }
        pq.write_table(
            pa.Table.from_pylist([row]), tmp_path / f"ridership.parquet/{month}.parquet"
        )
    scratch_glob = SharedPath(spark, f"{shared_folder(spark)}/railgap/scratch/*")
    paths_before = scratch_glob.matches()
    totals_df = discover_jobs()["stream_stop_demand"](
        spark, str(tmp_path), files_per_batch=1
    )
    assert (
        totals_df.collect() == [("01", 2, 14, None)]
        and scratch_glob.matches() == paths_before
    )


def test_late_arriving_failure_merges_two_outages(spark, tmp_path):
    def ingest_and_count_failures(*minutes: float) -> list[int]:
        rows = [
            api_page_row(int(m), 1, "ridership", 1, 5, None, status=500, minute=m)
            for m in minutes
        ]
        write_rows(
            tmp_path / f"api_pages.parquet/{minutes[0]}.parquet", "api_pages", rows
        )
        outages_df = discover_jobs()["stream_fetch_outages"](
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return [row.failures for row in outages_df.orderBy("first_failure").collect()]

    assert ingest_and_count_failures(3, 23, 33.001) == [1, 1, 1]
    assert ingest_and_count_failures(13) == [3, 1]
