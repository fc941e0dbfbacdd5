"""Operators that turn a raw corpus into training data for language models.

All operators follow these conventions:

- Input documents are a DataFrame with `doc_id` and `text` columns. Null text is treated as empty,
  and text is never truncated.
- Operators select only the columns they need, so extra columns never collide with internal ones.
  Filters (`filter_by_*`, `drop_*`) preserve the input columns.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to the shared `spark.checkpoint.dir` and survive executor loss.
"""
