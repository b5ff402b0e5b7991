"""Preparation of text corpora for language-model training.

Each module holds one operator over documents, pages or embeddings. Nothing
else in the library depends on this subpackage.
"""
