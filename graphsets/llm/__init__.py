"""Operators that prepare text for training language models.

| Module | Purpose |
| --- | --- |
| `decontamination` | Find documents that contain benchmark items |
| `language` | Train and apply a language identification model |
| `chat` | Validate and format conversations, with a loss mask |
| `katz` | Train a backoff n-gram model and score texts |
| `line_dedup` | Remove exact and near-duplicate lines |
| `token_counts` | Count byte-level BPE tokens |
| `spotsigs` | Fingerprint documents and match the fingerprints |
| `licenses` | Detect license notices |
| `ngram_join` | Group documents by the Jaccard similarity of their shingles |
| `mixing` | Upsample and downsample documents to match target source weights |
| `token_files` | Write and read token ids as fixed-length sequences |
| `merkle` | Compute a dataset's Merkle root and inclusion proofs for its rows |
| `lexical_search` | Rank documents for queries by BM25 |
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only the third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
