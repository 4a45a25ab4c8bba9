"""Predefined queries that expose each job, with its standard parameters, as a function of ``(spark, data_dir)``.

``data_dir`` contains the tables defined by :class:`starsift.sources.tables.Tables`. Jobs that write output use a
new scratch directory, and the query returns the written data.

Where a result can be expressed in SQL, a ``<QUERY>_SQL`` constant next to the function provides a DuckDB
reference query, written for clarity rather than speed. The tests validate each query against its reference.
"""
