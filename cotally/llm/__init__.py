"""Text preprocessing for language-model training: filtering, deduplication, scans and tokenization.

The operators take `docs`, a DataFrame with an integer `doc_id` and a string `text`, and follow
these conventions:

- Reports return one row per input row, preserving duplicate rows, duplicate ids and null ids.
  Empty input produces an empty report.
- Null text is treated as an empty string. Texts are processed in full, regardless of length.
- Other columns are ignored by reports and passed through unchanged by filters, regardless of name.

Nothing else in the library imports this package.
"""
