"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. The operators share these conventions:

* A corpus has an integer ``doc_id`` column and a ``text`` column. Other columns are never read
  implicitly, regardless of their names.
* Null text is treated as an empty string, and text is never truncated.
* Each id identifies one document. Each operator documents how it handles duplicate and null ids.
* Token ids are packed into one binary value per document as little-endian unsigned 32-bit integers.
"""
