"""Text preprocessing for language-model training: filtering, deduplication, tokenization, packing and vector search.

Spark handles partitioning and shuffles; NumPy and Arrow process bounded-size batches within tasks. The rest of the
library does not depend on this package.
"""
