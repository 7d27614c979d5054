"""Preparation of text corpora for language-model training.

Each module holds one operator and a ``(spark, data_dir) -> DataFrame``
function that applies it to a landed table with production parameters.
"""
