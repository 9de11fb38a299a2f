"""Text corpus preprocessing for language-model training.

The operators take DataFrames of documents with an integer `doc_id` and a `text` column. `jobs` runs
each operator on a directory of tables. Nothing else in the library depends on this package.
"""
