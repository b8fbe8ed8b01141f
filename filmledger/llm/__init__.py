"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. All operators follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Texts are never truncated, regardless of length.
- Extra columns are passed through, unless an output column of the same name overwrites them.
- Empty input produces empty output.

Each operator documents how it handles null ids, duplicate rows and ties.
"""
