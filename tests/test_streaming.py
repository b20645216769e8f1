"""Streaming jobs end with the batch result, whatever the arrival order.

Allocations are split into files that arrive shuffled, one file per
micro-batch, and the query is stopped and restarted half way.
"""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from workledger.model import ALLOCATION
from workledger.plans import reports, views
from workledger.sources.tables import Tables
from workledger.streaming.department_cost import maintain_department_cost
from workledger.streaming.limit_monitor import monitor_instance_limits


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def arrivals(spark, request):
    """Allocation rows cut into shuffled files, plus a folder they arrive in."""
    t = Tables(spark, data_dir(request.param))
    raw = t.raw("allocation").withColumn("_part", (F.rand(3) * 6).cast("int"))
    staging = tempfile.mkdtemp(prefix="arrivals-")
    raw.write.partitionBy("_part").parquet(f"{staging}/parts")
    files = []
    for root, _, names in os.walk(f"{staging}/parts"):
        files += [os.path.join(root, n) for n in names if n.endswith(".parquet")]
    random.Random(5).shuffle(files)
    return t, files


def _run_twice(spark, files, job):
    """Deliver half the files, run, deliver the rest, run again on the same state."""
    inbox = tempfile.mkdtemp(prefix="inbox-")
    out = tempfile.mkdtemp(prefix="state-")
    half = len(files) // 2

    def deliver(chunk):
        for k, path in enumerate(chunk):
            df = spark.read.parquet(path).select(*ALLOCATION.column_names)
            df.coalesce(1).write.parquet(f"{inbox}/n{len(os.listdir(inbox)):03d}_{k}")

    def stream():
        return (spark.readStream.schema(ALLOCATION.schema)
                .option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", "true").parquet(inbox))

    deliver(files[:half])
    job(stream(), out)
    deliver(files[half:])
    return job(stream(), out)


def test_streaming_limit_violations(spark, arrivals):
    t, files = arrivals
    got = _run_twice(spark, files, lambda s, out: monitor_instance_limits(t, s, out))
    assert _rows(got) == _rows(reports.limit_violations(t))


def test_streaming_department_cost(spark, arrivals):
    t, files = arrivals
    got = _run_twice(spark, files, lambda s, out: maintain_department_cost(t, s, out))
    assert _rows(got) == _rows(views.department_cost_by_period(t))
