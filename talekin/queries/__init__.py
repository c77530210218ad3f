"""Predefined queries that run the library against an archive export.

Each public function takes a SparkSession and the export folder and returns a DataFrame. The export is
read-only: jobs that write use a scratch workspace initialized from its tables. Each module has a companion
`_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
