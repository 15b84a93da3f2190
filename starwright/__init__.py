"""starwright: build and query a film-rental star-schema warehouse on Apache Spark.

The package turns ten normalized rental tables into five dimensions and one
rental fact, loads them with replace, append or fail-if-exists semantics, checks
tables against declared column contracts, and checks task-edge tables for cycles
and connectivity. Every operator is a plain function over DataFrames that Spark
plans and runs; nothing is collected to the driver beyond bounded summaries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
