"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Its operators expect documents with an integer
``doc_id`` column and a ``text`` column. Output columns overwrite input columns of the same name.
"""
