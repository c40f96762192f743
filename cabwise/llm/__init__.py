"""Preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own parameters, and a small function of ``(spark, tables)`` that applies it
to a folder of tables.  The operators read ``documents`` (doc_id, text, lang,
source, ...), ``benchmark``, ``labels``, ``conversations`` and ``embeddings``.
"""
