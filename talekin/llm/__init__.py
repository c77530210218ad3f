"""Operators that prepare a text corpus for training language models.

They take DataFrames with a `text` column and, where rows refer to each other, a `doc_id`.
The rest of the library does not depend on this package.
"""
