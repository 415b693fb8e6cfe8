"""Prepare text corpora for language-model training: filter, deduplicate, score, mix, encode.

Every operator takes a DataFrame with ``doc_id`` and ``text``. Other columns are ignored regardless
of their names, unless documented otherwise. Nothing else in the library depends on this package.
"""
