"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator preserves all input rows and columns and appends its
results as new columns, replacing any input column of the same name. Null text is treated as an
empty string, duplicate rows get identical results, and empty input produces empty output.
"""
