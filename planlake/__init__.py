"""planlake: plan-benefit analytics on Spark.

Wide, tab-delimited health-plan benefit files are landed as bronze tables,
unpivoted to long rows and enriched from a benefits dictionary (silver), then
published as plan-master, services, cost-sharing and limit tables (gold), with
data-quality checks and a load log along the way.  Every operator is a
DataFrame -> DataFrame or Column -> Column function over Spark's own
operators; only the jobs in ``planlake.plans`` and ``planlake.streaming``
write anything.
"""

from planlake.config import Config

__all__ = ["Config"]
