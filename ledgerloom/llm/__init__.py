"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it.

``html_text``    main content extraction from web pages, using per-host wrapper induction
``urls``         URL filtering with rules and boosted trees
``quality``      document quality scoring from a classifier and site reputation
``simhash``      near-duplicate text clustering
``embeddings``   near-duplicate vector clustering
``passages``     passage-level deduplication against earlier documents
``syncmers``     positional text fingerprints
``mixing``       source upsampling to target weights
``byte_bpe``     byte-level BPE encoding and decoding
``token_store``  binary shards of token ids with lookup by key
``queries``      entry points for the above, taking a session and a directory of tables
"""

from pyspark import cloudpickle

import ledgerloom

# Pickle the package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(ledgerloom)
