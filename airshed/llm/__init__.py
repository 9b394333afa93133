"""Operators that prepare text corpora for language-model training, on Spark.

Each module holds one operator with its own general interface; ``jobs`` applies them to
a folder of ``documents``, ``labels``, ``benchmark`` and ``conversations`` tables.
"""
