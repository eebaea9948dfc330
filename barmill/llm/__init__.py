"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame with an integer ``doc_id`` and a ``text``, and handle edge cases consistently:

- Null text is treated as an empty string, and text is never truncated.
- Null and duplicate ``doc_id`` values are allowed. Every row is counted and gets its own result.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result. Where an operator passes them through, an output column
  overwrites an input column of the same name.

Nothing else in barmill depends on this package.
"""
