"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator over any DataFrame with the named columns;
``queries`` applies them to the tables of a data folder.
"""
