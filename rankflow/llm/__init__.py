"""Corpus preparation for language-model training.

Deduplication, extraction, filtering, decontamination and tokenization of
document tables.  Each module holds one operator with a general interface and
a function ``(spark, root)`` that applies it to the tables stored as
``<root>/<table>.parquet``.  ``text_arrays`` and ``parts`` are shared helpers.
"""
