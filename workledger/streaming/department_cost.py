"""Department cost kept up to date while allocations arrive as a stream.

Arriving rows are deduplicated on ``allocation_id`` (copies of a row share
it) and stored. Each micro-batch is then priced like any stored table, so
adaptive execution spreads employees and salary versions that hold a large
share of the rows, and its totals are merged into the ledger under the batch's
number: a batch that is repeated after a restart counts once. No watermark is
set, so rows for long-past periods still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workledger.plans.maintenance import COST_KEY, CostLedger, department_cost_of
from workledger.session import new_output_dir
from workledger.sources.tables import Tables
from workledger.streaming.source import run_available, table_stream


def maintain_department_cost(t: Tables, allocations: DataFrame, out: str) -> DataFrame:
    """Run over every arrived file; return the stored totals table."""
    ledger = CostLedger(t.spark, f"{out}/ledger")

    def merge(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/arrived/batch={batch_id}"
        batch.write.mode("append").parquet(path)
        # A repeated batch may have been stored before it failed.
        rows = t.spark.read.parquet(path).distinct()
        ledger.merge(department_cost_of(t, rows), str(batch_id))

    run_available(allocations.dropDuplicates(["allocation_id"]).writeStream
                  .option("checkpointLocation", f"{out}/checkpoint")
                  .foreachBatch(merge), t.spark)
    if not ledger.batches:
        return department_cost_of(t, t.allocation.limit(0)).select(*COST_KEY, "total_cost")
    return ledger.current().select(*COST_KEY, "total_cost")


def run_streaming_department_cost(spark: SparkSession, root: str) -> DataFrame:
    """Keep department cost by period current while allocations arrive as a stream."""
    t = Tables(spark, root)
    out = new_output_dir(spark, "streaming_department_cost")
    return maintain_department_cost(t, table_stream(spark, root, "allocation"), out)
