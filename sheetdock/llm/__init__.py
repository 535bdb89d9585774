"""Operators that turn a table of documents into training data for language models.

Unless documented otherwise, operators read only ``doc_id`` and ``text``, so other input columns
cannot collide with internal column names. Each row is treated as a document, even if its id is null
or duplicated, and empty input produces empty output.

=====================  ====================================================================
``quality``            quality rules evaluated once and stored as a failure bitmask
``near_duplicates``    near-duplicate clustering with an inverted-index join on MinHash
``repeated_words``     repeated passage removal using De Bruijn graph compaction
``repeated_bytes``     cross-document substring deduplication using suffix sorting
``contamination``      benchmark contamination detection using spaced seeds
``personal_data``      PII detection and redaction for addresses and account numbers
``language``           language identification with error-correcting output codes
``token_counts``       token counting with a cache keyed by digest
``mixing``             source sampling to target weights using weighted fair queueing
``token_shards``       token ids stored as wavelet matrices, one file per shard
``conversations``      role order repair with minimum-cost edits
``neighbours``         nearest-neighbour search using one-bit codes with error bounds
``lexical_search``     BM25 search by scanning texts with an Aho-Corasick automaton
``jobs``               entry points that run each operator on a directory of tables
=====================  ====================================================================
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
