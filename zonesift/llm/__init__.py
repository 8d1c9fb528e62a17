"""LLM data preparation: text extraction, filtering, deduplication, mixing, tokenization and sharding.

Operators take and return DataFrames. Those that add columns overwrite input columns of the same name; those that
return a report read only the columns they specify. The rest of the library does not depend on this package.
"""
