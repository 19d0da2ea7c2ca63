"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface over DataFrames; ``queries``
applies them to the tables ``documents``, ``pages``, ``embeddings``, ``benchmark`` and
``labels`` of a folder.  Nothing else in feedlens imports this sub-package.
"""
