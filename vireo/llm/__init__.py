"""Operators that turn crawled text into training data.

Each module is one operator over DataFrames: ``sharding``, ``warc``,
``simhash``, ``decontamination``, ``chat``, ``quality``, ``token_store``,
``licenses``, ``byte_bpe`` and ``language``.  ``jobs`` applies them to a data
folder.  Nothing outside this subpackage imports it.
"""
