"""Operators that prepare a text corpus for training a language model.

All operators except whitening take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

- Null text is treated as an empty string. Rows with a null `doc_id` cannot be identified and are dropped.
- Extra columns may have any name, including that of an output column. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
- Texts are loaded in full. A task holds a few megabytes of text in memory at a time, or a single larger text.
"""
