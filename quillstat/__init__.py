"""quillstat: rating models, exam classifiers and table profiling on Spark DataFrames.

Every operator takes DataFrames (or a folder of Parquet tables) and returns
DataFrames; all row-level work runs on Spark SQL, MLlib and Structured
Streaming.
"""

__version__ = "0.1.0"
