"""Operators that turn a raw corpus into training data for language models.

Each operator takes a DataFrame and the names of its input columns. All other columns are ignored,
so they cannot collide with output column names. A *word* is a sequence of characters other than
space and U+0009 to U+000D. Null text is treated as an empty string.
"""
