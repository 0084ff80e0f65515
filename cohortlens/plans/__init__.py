"""The named report queries, bound to the school-records tables.

Every public query takes ``(spark, root)`` where ``root`` is a folder of
Parquet tables, and returns a lazy DataFrame; ``query.on_tables(tables)`` runs
the same job over a ``SchoolTables`` built from DataFrames.
"""
