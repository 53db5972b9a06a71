"""Preparing text corpora for training language models.

Each module holds one operator over tables of documents, web pages or
conversations. Nothing else in the library imports this subpackage.
"""
