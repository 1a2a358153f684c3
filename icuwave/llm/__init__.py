"""Operators for preparing text corpora and embeddings for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions; :mod:`icuwave.llm.queries`
applies them to the tables under a root folder.
"""
