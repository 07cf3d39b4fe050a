"""Prepare a text corpus for language model training: filter, deduplicate, scrub and pack.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. They all treat null
text as empty, process texts of any length without truncation, and ignore other columns unless
documented otherwise. Nothing else in the library depends on this package.
"""
