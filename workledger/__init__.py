"""Teaching workload and staffing cost on Spark.

The library computes effective teaching hours per course instance, prices
every staff allocation at the salary version it names, rolls costs up by
instance, course, department and period, audits the per-period instance
limit, and provides the batch and streaming jobs that keep the underlying
tables sound: typed scans, conflict-skipping loads, surrogate ids, version
appends, key / check / reference validation, business rules and
referential updates and deletes.

Every job is a plain DataFrame transformation; Catalyst plans the joins and
aggregations, and nothing passes whole through the Spark driver.
"""

__all__ = ["model", "session"]
