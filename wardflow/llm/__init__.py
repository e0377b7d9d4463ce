"""Preparing text corpora for language-model training, as Spark jobs.

Every module holds one operation with a general interface (DataFrames in,
DataFrames out); ``queries`` applies them to the tables of one folder.

* ``neighbours``      -- approximate nearest neighbours by a forest of random-projection trees
* ``top_scores``      -- exact top-k search over sparse integer vectors
* ``licenses``        -- license phrases and notices found by diagonal voting
* ``secret_spans``    -- credentials, including ones whose parts are only telling together
* ``url_rules``       -- allow and block rules on host and path, in one sorted sweep
* ``pieces``          -- SentencePiece encoding and decoding by streaming Viterbi
* ``word_ids``        -- ids of whole texts through the tokenizers library
* ``token_files``     -- token-id files in Simple-8b blocks
* ``packing``         -- documents packed into training sequences
* ``quality``         -- a byte-level convolutional quality classifier
* ``near_duplicates`` -- groups of near-duplicate documents through an LSH forest
* ``set_join``        -- exact groups of similar texts by a size-aware join
* ``filter_audit``    -- what each filter of a chain removes, for all orders of the filters
* ``middle_filling``  -- fill-in-the-middle texts from seekable compressed frames
"""
