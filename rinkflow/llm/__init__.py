"""Operators that prepare text documents for language-model training.

A document table has the columns doc_id, text, lang, source and n_chars.
"""
