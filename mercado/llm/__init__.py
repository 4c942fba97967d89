"""Preparation of text corpora for training: cleaning, deduplication, packing and sharding.

Each module holds one operator over a ``documents``-like table; ``queries`` applies
them to a folder of tables. Nothing outside this package imports it.
"""
