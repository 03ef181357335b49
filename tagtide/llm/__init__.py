"""Operators that turn a raw text corpus into training data for language models.

Each operator is a module of DataFrame transformations; ``jobs`` applies them to a directory of
tables. Operators read only the columns they need and ignore extra columns, regardless of name.
Nothing outside this package depends on it.
"""
