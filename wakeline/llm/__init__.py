"""Text corpus preparation for language-model training: filtering, deduplication and packing.

Operators take and return DataFrames; ``queries`` applies them to a folder of Parquet tables. The
rest of wakeline does not depend on this package.
"""
