"""Operators that prepare text for training language models.

Each module implements one operator, and `queries` applies them to the tables in a data directory.
Nothing else in the library depends on this package.

All operators follow the same column conventions. Those that add columns overwrite input columns
of the same name and pass the rest through unchanged. Those that only filter rows leave all
columns unchanged.
"""
