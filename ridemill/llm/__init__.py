"""Prepare text corpora for language model training: filter, deduplicate, redact and tokenise.

Operators take a DataFrame with a bigint ``doc_id`` and a string ``text`` column. Nothing else in
the library depends on this package. See its README for an overview.
"""
