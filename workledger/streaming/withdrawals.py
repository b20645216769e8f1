"""Monitoring the instance limit while allocations are also withdrawn.

A message adds or withdraws one allocation. Both kinds carry the row's employee
and instance, and each counts once however often it comes, so the number of rows
that support an instance is the sum of ones and minus ones in any order, also when a
withdrawal comes before its row. Each micro-batch appends the sums that it
changed; the last sum of a pair is the current one, and a batch that is repeated
after a restart writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.plans import reports
from workledger.sources.tables import Tables
from workledger.streaming.source import path_exists, run_available

PAIR = ["employee_id", "course_instance_id"]
SUPPORTS = "employee_id bigint, course_instance_id string, supporting bigint, batch bigint"


def monitor_with_withdrawals(t: Tables, messages: DataFrame, out: str) -> DataFrame:
    """Process every message that has arrived; return the current violations of the limit.

    ``messages`` streams (allocation_id, employee_id, course_instance_id, withdrawn).
    """
    path = f"{out}/supports"
    supports = messages.dropDuplicates(["allocation_id", "withdrawn"]).groupBy(*PAIR).agg(
        F.sum(F.when(F.col("withdrawn"), -1).otherwise(1)).alias("supporting"))

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    run_available(supports.writeStream.outputMode("update").option("checkpointLocation", f"{out}/checkpoint")
                  .foreachBatch(publish), t.spark)
    written = t.spark.read.schema(SUPPORTS).parquet(path) if path_exists(t.spark, path) else t.spark.createDataFrame([], SUPPORTS)
    current = written.groupBy(*PAIR).agg(F.max_by("supporting", "batch").alias("supporting"))
    return reports.limit_violations(t.replace(allocation=current.where("supporting > 0").select(*PAIR)))
