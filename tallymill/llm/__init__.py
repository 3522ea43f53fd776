"""Operators that turn a raw corpus into training data for language models.

They build on the rest of the library, which does not depend on them. Each operator reads only the
columns it specifies, so extra columns have no effect, and returns an empty result for empty
input.
"""
