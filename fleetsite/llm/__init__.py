"""Text corpus preprocessing for language-model training: filtering, deduplication and tokenization.

Row-wise operators append columns to their input. They keep every row, including duplicates, and
overwrite any input column that shares a name with an output column. Operators that compare rows
return one result row per input row and ignore all other columns.
"""
