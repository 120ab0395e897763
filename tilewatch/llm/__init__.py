"""Preparation of text corpora for training language models.

Each module holds one operation over a table of documents, pages or vectors;
``queries`` applies them to the tables of a folder.
"""
