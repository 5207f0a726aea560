"""Operators that prepare a text corpus for training language models.

They take a table of documents with an integer ``doc_id`` and a ``text``. Nothing else in ringbook depends on them.
"""
