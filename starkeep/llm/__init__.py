"""Operators that prepare text corpora for language model training.

Each module contains one operator or shared helpers. Unless documented otherwise, an operator
reads the `doc_id` and `text` columns, treats null text as an empty string, processes texts of
any length without truncation, and returns one row per input row, including duplicates.
Output columns overwrite input columns of the same name, and empty input produces an
empty result.
"""
