"""Text preparation for language model training: archives, filtering, deduplication, mixing, tokenization and search.

Nothing else in the library depends on this subpackage. Its operators follow these conventions:

- Null text is treated as an empty string, and texts are always processed in full.
- Operators that add columns overwrite input columns with the same names and preserve all other columns, regardless
  of their names.
- When rows are compared, a document is identified by its (id, text) pair. Null is a valid id.
"""
