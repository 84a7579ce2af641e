"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies them to
the tables of a corpus folder (``documents``, ``labels``, ``pages``, ``conversations``,
``embeddings``).

* ``simhash``         - near-duplicate groups by 64-bit fingerprints and vantage-point trees
* ``language``        - language identification with calibrated rejection
* ``quality``         - text statistics and host-wide repeated-line removal
* ``packing``         - packing of tokenised documents into fixed-length sequences
* ``secrets``         - credential findings judged by a random forest, and their redaction
* ``bpe``             - exact byte-pair encoding and decoding
* ``toxicity``        - toxic-text scores
* ``warc``            - web archives with revisit records, and their capture index
* ``chat``            - speaker roles of transcripts and canonical rendering
* ``topk``            - exact inner-product search over quantised vectors
* ``alignment``       - how the tokens of two tokenizers line up, and how usual each match is
* ``jaccard``         - groups of documents that share nearly all their word n-grams
* ``trie``            - common starts of conversations as a prefix trie with subtree totals

``subword``, ``components``, ``storage`` and ``arrow`` are shared building blocks.
"""
