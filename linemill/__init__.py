"""linemill: batch and streaming analytics over raw text lines on Spark.

The library turns line-oriented inputs (temperature logs, friend lists, page
link lists, short posts and plain text) into typed tables and runs five
workloads on them with Spark DataFrames: word counts, monthly top-k readings,
mutual-friend recommendations, iterative link rank and TF-IDF weighting.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
