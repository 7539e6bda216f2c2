"""tablekit: everyday table and text work as distributed Spark jobs.

Loading delimited, JSON, Parquet and ragged text files; cleaning and de-duplicating
records; joins and set operations; grouped and cubed aggregates; ranking; calendar
arithmetic; time-window totals; word counts; graph reach over friend lists; small
models; and streaming ingest.  Every operator takes and returns Spark DataFrames so
that it chains with ``df.transform`` and stays distributed on large inputs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
