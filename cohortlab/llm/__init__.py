"""Preparation of text corpora for language-model training.

Each module is one operator on documents (or on embeddings); ``queries`` wires
them to the tables of a dataset folder.
"""
