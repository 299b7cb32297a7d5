"""Text corpus preparation for language model training: scanning, filtering, deduplication, tokenization and packing.

The operators take a DataFrame with the columns ``doc_id`` (an integer) and ``text``. Nothing else in the library
imports this subpackage.
"""
