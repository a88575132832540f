"""Operators that prepare text corpora for training language models. The rest of the library does not depend on them.

Unless stated otherwise, *documents* are rows with an integer ``doc_id`` and a ``text`` column.
"""
