"""Ready-made runs of the jobs and reports over a folder of Parquet tables.

Every query takes a session and that folder and returns a DataFrame. Those that store something do
so in a new workspace in the shared checkpoint folder; the input tables are never changed.

Where SQL can state a result, a ``*_SQL`` constant follows the query. It is written for DuckDB, with
the tables as views, and favours plainness over speed. The tests compare the two.
"""
