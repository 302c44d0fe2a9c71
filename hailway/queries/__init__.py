"""Every job and report as a function of a session and a dataset folder (see ``Dataset``).

Queries that store tables do so in a scratch lake and return what they read back. Where a result can be stated
in SQL, a constant beside the query states it in the plainest way, for DuckDB, and the tests compare the two.
"""
