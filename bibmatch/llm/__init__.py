"""Preparation of text corpora for language-model training: counting, packing
and storing tokens, exact and near de-duplication of documents and embeddings,
repeated-line removal, surrogates for personal data and toxicity scores.

Each module holds one operator over DataFrames, and a job of
``(spark, data_dir)`` that applies it to the ``documents`` or ``embeddings``
table of a data folder."""
