"""Preparation of text corpora for language-model training, as Spark jobs.

Operators work on a ``documents`` table (``doc_id``, ``text``, ``source`` and
any further columns); ``jobs`` holds one ``(spark, data_dir)`` function per
named query.
"""
