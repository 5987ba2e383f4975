"""Operators that prepare document collections for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a folder (``documents``, ``pages``, ``embeddings``,
``labels``). Nothing else in the library depends on this subpackage.
"""
