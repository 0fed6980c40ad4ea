"""Operators that prepare text documents for language-model training.

Each module holds one operator over a ``documents`` table (doc_id, text, lang,
source, n_chars; further columns are allowed). ``queries`` applies them to the
stored tables. Nothing outside this package imports it.
"""
