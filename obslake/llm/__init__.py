"""Operators that turn a table of documents into training data for language models.

Unless an operator documents otherwise:

- Documents have an integer ``doc_id`` and a ``text``. Null text is treated as an empty string.
- Every input row gets a result, so duplicate rows produce duplicate results and empty input produces empty output.
- Other columns pass through, except that an output column overwrites an input column of the same name.
- Each text is processed in full. Task memory scales with the longest text, not with the table size.

Nothing else in the library depends on this package.
"""
