"""Prepare text corpora for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and process each text in full. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as empty, and invalid UTF-8 bytes become replacement characters.
- Empty input produces an empty result.
- Operators that add columns preserve every row, including duplicates and rows with a null id. An input column with
  the same name as an added column is overwritten, and all others pass through.
- Operators that return their own schema ignore any extra input columns.

Nothing else in flowlens depends on this package.
"""
