"""Preparing text for training language models: deduplication, cleaning, search, packing and sharding.

Each module holds one operator as DataFrame-to-DataFrame functions;
``queries`` applies them to a folder of tables.  Functions that run Python on
executors import this package there, so install it on (or ship it to) them.
"""
