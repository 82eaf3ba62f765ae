"""throttlescope: Spark jobs that measure Internet traffic shaping from probe logs.

The library turns archives of raw probe logs into validated, quality-graded test
records, enriches each test with its country, local time and Internet provider,
and computes shaping reports, capacity profiles, detector reliability figures and
statistical tests.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions; ``throttlescope.plans.jobs`` wires them into jobs that
read a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
