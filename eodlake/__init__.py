"""eodlake: end-of-day market data pipelines on Spark.

Symbol requests are parsed, provider bars are landed as a bronze layer partitioned by
ticker and load date, loads are curated into sorted silver snapshots, snapshots are
validated and published to a gold warehouse table. Every step is a DataFrame operator
so that Catalyst plans the work and executors do it; only resolved dates and check
counts ever come back to the driver.
"""

__all__ = ["schemas", "session"]
