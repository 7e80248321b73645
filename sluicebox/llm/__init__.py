"""Operators that turn a corpus of documents into training data for language models.

Unless documented otherwise, an operator returns its input rows with additional columns. These
replace input columns of the same name; all other columns pass through, regardless of their names.
Empty input yields an empty result with the usual schema. Invalid UTF-8 bytes never fail a job:
the operators that label, hash, scan or encode text decode them as U+FFFD.
"""
