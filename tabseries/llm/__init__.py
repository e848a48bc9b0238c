"""Operators that prepare text corpora for training language models.

Unless documented otherwise, each operator reads the `doc_id` and `text` columns, treats null text
as empty, processes text of any length without truncation, returns an empty result for empty input,
and overwrites any input column that shares a name with an output column. The rest of the library
does not depend on this package.
"""
