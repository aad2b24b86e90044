"""Text corpus preparation for language model training: filtering, deduplication, encoding and packing.

Operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. They read only the columns
they specify, so additional columns can have any name. Nothing else in the library depends on this package.
"""
