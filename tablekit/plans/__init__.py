"""Ready-made jobs over the people, text, bank, shop and solids tables.

Each job is a function ``(spark, folder) -> DataFrame`` that reads its tables from
``folder`` and returns a lazy result.  Where a job's answer can be stated in SQL, a
constant ending in ``_SQL`` beside it states it for DuckDB over the same tables; the
tests compare the two.
"""
