"""Preparation of language-model training data: cleaning, deduplication, mixing, packing.

Every operator takes a DataFrame and returns one; column names are parameters that
default to those of a ``documents`` table (doc_id, text, lang, source). Nothing outside
this package depends on it.
"""
