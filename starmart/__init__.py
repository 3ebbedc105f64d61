"""starmart: a Spark-native sales analytics engine.

Loads flat 50-column sales extracts (Parquet, CSV text, JDBC), models them as a star schema
with reproducible content-hash keys, and publishes product, customer, time, store, supplier and
product-quality reports, plus data-quality checks, streaming ingest and export layouts.

Everything is expressed with DataFrame operations so Catalyst plans it and the same code runs
on a laptop or a cluster.
"""

__all__ = ["schemas", "jobs"]
