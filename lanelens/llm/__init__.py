"""Operators that turn a table of documents into training data.

Each module is one operator over a DataFrame with ``doc_id`` and ``text``
columns, and the job that applies it to the ``documents`` table of a folder.
"""
