"""Instance-limit monitoring while allocations arrive as a stream.

The state is the set of distinct (employee, instance, year, period) pairs,
kept by a streaming deduplication, and a count per employee, year and
period. Each micro-batch writes only the counts that it changed and that are
over the stored limit. Counts never fall, so the largest one written for a
group is the current one. Both states survive restarts through the query's
checkpoint, and the counts do not depend on arrival order or micro-batch
sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.plans import reports
from workledger.session import new_output_dir
from workledger.sources.tables import Tables
from workledger.streaming.source import path_exists, run_available, table_stream


def instance_counts_stream(allocations: DataFrame, periods: DataFrame) -> DataFrame:
    """Streaming distinct-instance counts per employee, study year and period."""
    joined = allocations.select("employee_id", "course_instance_id").join(
        periods, F.col("course_instance_id") == F.col("instance_id"))
    return (joined.dropDuplicates(["employee_id", "course_instance_id",
                                   "study_year", "study_period"])
            .groupBy("employee_id", "study_year", "study_period")
            .agg(F.count(F.lit(1)).alias("n")))


def monitor_instance_limits(t: Tables, allocations: DataFrame, out: str) -> DataFrame:
    """Run the monitor over every arrived file; return the current violations.

    ``out`` holds the checkpoint and the violations table; running again on
    the same folder resumes where the last run stopped. With no stored
    limit the comparison is with NULL and nothing is reported.
    """
    spark = t.spark
    violations_path = f"{out}/violations"
    lim = reports.stored_limit(t)
    counts = instance_counts_stream(allocations, reports.instance_periods(t))
    over = F.col("n") > F.lit(lim) if lim is not None else F.lit(False)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(violations_path)

    run_available(counts.where(over).writeStream.outputMode("update")
                  .option("checkpointLocation", f"{out}/checkpoint")
                  .foreachBatch(publish), t.spark)
    if not path_exists(spark, violations_path):
        return spark.createDataFrame(
            [], "employee_id bigint, study_year int, study_period string, n bigint")
    return spark.read.parquet(violations_path).groupBy("employee_id", "study_year", "study_period").agg(
        F.max("n").alias("n"))


def run_streaming_limit_violations(spark: SparkSession, root: str) -> DataFrame:
    """Monitor instance-limit violations while allocations arrive as a stream."""
    t = Tables(spark, root)
    out = new_output_dir(spark, "streaming_limit_violations")
    return monitor_instance_limits(t, table_stream(spark, root, "allocation"), out)
