"""tessera: Spark-native ETL jobs for bibliographic enrichment, article search,
transaction streams and payment schedules.

The library is a set of functions from DataFrames to DataFrames (and from
Columns to Columns). Readers and writers sit at the edges; jobs in
``tessera.plans`` and ``tessera.streaming`` compose them.
"""

__version__ = "0.1.0"
