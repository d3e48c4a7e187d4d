"""Prepare training data from a document corpus: filter, deduplicate, tokenize, pack, shard and archive.

Operators take a DataFrame with ``doc_id`` and ``text``. Null text is always treated as empty. Operators
that add columns overwrite input columns of the same name, and filters return the input
columns unchanged. Nothing else in the library depends on this package.
"""
