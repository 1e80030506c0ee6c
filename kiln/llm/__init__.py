"""Operators that prepare text corpora and vectors for language-model training.

Each module holds one operator with its own general interface;
``kiln.llm.queries`` applies them to a folder of tables.
"""
