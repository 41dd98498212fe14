"""Jobs that apply the generic sources and operators to the retailer's tables.

A *job* is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that maintain tables
also take a ``root`` storage directory; if it is omitted, they start with empty tables in a new
directory under ``spark.checkpoint.dir``.
"""
