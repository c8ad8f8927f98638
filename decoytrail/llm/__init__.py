"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with the columns ``doc_id`` (an integer) and ``text``. Operators read only their documented
columns and ignore all others, regardless of name. The rest of the library does not depend on this package.
"""
