"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents (or a small family of them);
``jobs`` applies them to a dataset folder.  Every operator reads whole texts of all rows.
"""
