"""Prepare a text corpus for training a language model: filter, deduplicate, decontaminate and tokenize it.

Operators take DataFrames with an integer `doc_id` column and a `text` column. `wardtally.llm.queries` runs each
operator on a directory of tables. Nothing else in the library depends on this package.
"""
