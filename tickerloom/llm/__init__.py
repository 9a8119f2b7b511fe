"""Operators that turn a raw text corpus into training data for language models.

See `documents` for how all operators handle nulls, duplicate rows and extra columns. `queries` runs
each operator on a directory of tables. Nothing else in the library depends on this package.
"""
