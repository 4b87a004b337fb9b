"""Text preprocessing for language-model training: filtering, deduplication, mixing, sharding and token files.

Conventions shared by all operators:

- IDs are integers. Texts are processed in full, and null text is treated as an empty string.
- Operators that add columns preserve all input rows and other columns, regardless of their names. An input column
  with the same name as an added column is overwritten.
- The input may be evaluated more than once, so it must be deterministic.
- Intermediate results are written to `spark.checkpoint.dir`, so they survive executor loss.
"""
