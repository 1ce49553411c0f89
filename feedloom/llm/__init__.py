"""Text preprocessing for language model training: filtering, deduplication, redaction and tokenization.

Operators take a DataFrame and return it with added columns, one output row per input row. An input
column with the same name as an added column is overwritten; all others pass through unchanged.
Nothing else in the library depends on this package.
"""
