"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and one query of
``(spark, base_dir)`` that applies it to the whole ``documents`` (or ``pages``)
table.  Nothing else in the package imports this subpackage.
"""
