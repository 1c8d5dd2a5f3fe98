"""Text corpus preprocessing for language model training.

Each operator takes one or more DataFrames and returns a DataFrame. Unless documented otherwise,
all operators handle edge cases the same way:

* Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
* Each input row produces one output row, so duplicates are kept and empty input gives empty output.
* Other columns pass through, including nulls. A column with an output's name is overwritten.
"""
