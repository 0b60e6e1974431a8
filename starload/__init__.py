"""starload: incremental star-schema loading on Apache Spark.

Flat sale records become a star schema (four type-1 dimensions and a fact)
that is kept up to date incrementally: typed CSV and JDBC ingestion,
high-watermark extraction into raw (bronze) Parquet batches, a refined
(silver) layer, type-1 dimensions with stable surrogate keys, fact loading
by keyed upsert, data-quality audits, reports and Structured Streaming
variants of the same steps.

Every step is a DataFrame -> DataFrame function; I/O lives in
``starload.sources``.  Only ``starload.plans.sales`` knows the sales columns.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
