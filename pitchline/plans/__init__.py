"""Query plans: each public function takes ``(spark, root, ...)`` where ``root``
is the folder holding the raw tables, and returns a lazy DataFrame.

Constants named ``*_SQL`` state the same result in plain SQL over the raw
tables (registered as views under their names); the test suite runs them in
DuckDB and compares.
"""
