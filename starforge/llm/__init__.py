"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of texts, pages or vectors;
``queries`` applies them to the corpus tables of a folder.
"""
