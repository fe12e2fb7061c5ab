"""Preparing text corpora for language-model training.

Each module holds one operator on tables of documents, vectors or web pages;
``queries`` applies them to stored tables.
"""
