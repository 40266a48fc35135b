"""shelfwise: stock-feed analytics on Apache Spark.

A store chain lands JSON product pages as files. shelfwise loads them into a
raw (bronze) table, keeps the current stock of every product (silver), flags
low and excess stock, and publishes stock reports (gold). Every operator is a
DataFrame -> DataFrame function so that Catalyst plans, prunes and pushes
down the whole pipeline; I/O stays at the edges in ``sources`` and ``plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
