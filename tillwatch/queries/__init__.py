"""Ready-made queries, each a function of a session and a data folder (see `tillwatch.sources.dataset`).

They only wire the folder's tables to the library with fixed parameters. The folder is never written
to: a query that changes tables works on a copy in the session's shared folder.

A module named `*_sql` states the results of its neighbour again in DuckDB's SQL, for the tests.
"""
