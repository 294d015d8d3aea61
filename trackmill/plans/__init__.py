"""Batch jobs.

Each module defines DataFrame transformations and one job, named after the module, that applies them to a
directory of raw tables. A `.sql` file of the same name holds the DuckDB reference query used by the tests.
"""
