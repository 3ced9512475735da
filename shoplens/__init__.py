"""shoplens: retail order analytics on Spark DataFrames.

Monthly revenue trends, product and category rankings, recency / frequency /
monetary customer segments, and the table work around them (typed loading,
constraint checks, deduplication, merges of landed files, streaming ingest),
all as built-in Spark expressions over tables of any size.
"""

__version__ = "0.1.0"
