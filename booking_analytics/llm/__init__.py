"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and a function of
``(spark, tables_dir)`` that applies it to the bundled tables. They share the
word splitting of ``words``, the work tables of ``storage`` and the connected
components of ``components``.
"""
