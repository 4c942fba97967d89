"""Marketplace analytics on Spark.

Raw marketplace exports (orders, customers, items, payments, reviews, products,
sellers, zip-area coordinates and category names) are audited, cleaned and
joined into an order-level analysis table, which feeds delivery, review,
payment, geography and seller reports and Spark ML models.

Every report is a function from DataFrames to a DataFrame, built from Spark's
own expressions so Catalyst can prune, push down and plan it.

Package layout:

* ``sources``    - declared schemas, table reading, ingest, Parquet sinks
* ``functions``  - shared column expressions and statistics
* ``operators``  - the cleaning steps, reports, features and models
* ``plans``      - end-to-end jobs that read a folder of tables
* ``streaming``  - Structured Streaming ingest and incremental refresh
"""

__version__ = "0.1.0"
