"""Operators that prepare text corpora for language-model training.

Documents are rows with ``doc_id`` and ``text``; conversations are rows by
turn.  Nothing outside this subpackage imports it.
"""
