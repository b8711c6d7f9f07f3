"""Ready-made queries: each takes a session and a folder of input tables and returns a DataFrame.

Dates default to those in `defaults`. A query that stores something does so in a new warehouse
under the shared folder and never changes its input. The `*_sql` modules state the same results
in DuckDB SQL, and the tests compare the two.
"""
