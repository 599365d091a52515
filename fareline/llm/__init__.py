"""Prepare text corpora for training language models: filter, deduplicate, decontaminate, tokenize and pack them.

Operators take a DataFrame with ``doc_id`` and ``text``. Nothing else in the library depends on this package.
"""
