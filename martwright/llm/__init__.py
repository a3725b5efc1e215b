"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames, and the report that applies it
to a folder of tables:

* ``sharding``: size-balanced shards by sampled splitters
* ``quality``: a text-quality classifier on hashed word n-grams
* ``exact_dedup``: duplicates of an immutable snapshot and within a new batch
* ``near_dedup``: similarity join of documents on their word shingles
* ``vector_search``: exact inner-product top-k
* ``chat``: chat templates with loss masks
* ``byte_bpe``: byte-level BPE encoding and decoding
* ``packing``: best-fit packing of token sequences
* ``token_counts``: cached token counts
* ``passage_dedup``: removal of passages that earlier documents hold
* ``toxicity``: a convolutional toxicity classifier with a threshold for each language
* ``conversation_trie``: which openings conversations share, and what sharing saves
* ``whitening``: leading components of embeddings, without covariance and at unit variance

Nothing outside this package imports it.
"""
