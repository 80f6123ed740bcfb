"""Operators for preparing text corpora for language-model training.

Every module holds one operator: DataFrame in, DataFrame out. ``corpus_jobs``
applies them to stored tables.
"""
