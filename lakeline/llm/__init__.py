"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames and a
run function ``name(spark, tables_dir)`` that applies it to a whole table.
"""
