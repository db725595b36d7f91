"""Preparing text corpora for language-model training.

Documents are rows of ``doc_id, text, lang, source, n_chars``. Each module holds
one operator as DataFrame functions plus a job taking ``(spark, root)``.
"""
