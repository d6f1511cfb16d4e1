"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Row-wise operators return their input with
result columns added; a result column replaces an input column of the same name.
"""
