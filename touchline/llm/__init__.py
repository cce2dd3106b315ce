"""Text preparation for language model training: cleaning, deduplication, mixing and encoding.

Operators take a DataFrame of documents with `doc_id` and `text`. They read only the columns they
need, so extra columns cannot cause name collisions. Null text is treated as empty, and empty
input produces an empty result. Nothing else in the library imports this package.
"""
