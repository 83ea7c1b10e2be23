"""Text corpus preparation for language-model training: filter, deduplicate, tokenize and pack.

The operators take a DataFrame of documents with `doc_id` and `text` columns, and `jobs` runs each
on a directory of tables. Column names starting with an underscore are reserved for internal use;
input columns with such names are accepted but may be dropped.
"""
