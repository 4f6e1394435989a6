"""The command-line runner, session sizing and number-encoded decimals."""

import os
import subprocess
import sys
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkNotImplementedError

from changelens import schemas, workspace
from changelens.session import recommended_conf
from changelens.sources import topics
from tests.conftest import data_dir


def test_recommended_conf_scales_partitions_with_input():
    small = recommended_conf(10 * 1024 * 1024, cores=8)
    big = recommended_conf(100 * 1024**4, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024 * 1024)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_command_line_writes_a_job_result():
    out = os.path.join(tempfile.mkdtemp(prefix="changelens-cli-"), "result")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    subprocess.run(
        [sys.executable, "-m", "changelens", "booked_orders", data_dir("sf0.001"), out, "--master", "local[2]", "--cores", "2"],
        check=True, env=env, capture_output=True, timeout=600,
    )
    table = pq.read_table(out)
    assert table.num_rows > 0 and "booked_at" in table.column_names


def test_number_encoded_decimals(spark):
    import datetime as dt
    # made-up records whose decimals are sent as JSON numbers and numeric text
    rows = [("cdc.ecommerce.products", 0, 1, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), "{}",
             '{"id": 1, "price": 1499, "__op": "c"}'),
            ("cdc.ecommerce.products", 0, 2, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), "{}",
             '{"id": 2, "price": "149.99", "__op": "c"}')]
    records = spark.createDataFrame(rows, schemas.TOPIC_RECORDS)
    got = {r.id: r.price for r in topics.decode_change_records(records, decimals="number").collect()}
    assert got == {1: Decimal("1499.00"), 2: Decimal("149.99")}


def test_a_remote_session_without_a_shared_folder_is_an_error():
    class Remote:
        """Stands in for a session without a SparkContext or a checkpoint folder."""

        class conf:
            @staticmethod
            def get(name, default):
                return default

        @property
        def sparkContext(self):
            raise PySparkNotImplementedError(errorClass="NOT_IMPLEMENTED", messageParameters={"feature": "sparkContext"})

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.checkpoint_root(Remote())
