"""Preparation of text corpora for language-model training.

Each module holds one operator on a DataFrame of documents, pages or vectors;
``queries`` applies them to whole tables.  Nothing outside this package
imports it.
"""
