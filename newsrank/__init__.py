"""newsrank: categorise news for corporate clients and rank it per client, on Spark.

The library is a set of column functions (``newsrank.functions``), DataFrame
operators (``newsrank.operators``), readers and writers (``newsrank.sources``),
end-to-end batch plans (``newsrank.plans``) and Structured Streaming jobs
(``newsrank.streaming``). ``newsrank.jobs`` holds one entry point per job,
each taking a ``SparkSession`` and the folder that holds the input tables.
"""

__all__ = ["config", "schemas"]
