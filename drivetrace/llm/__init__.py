"""Operators that turn a raw text corpus into training data for language models.

    quality_classifier, quality_rules                          quality filtering
    exact_dedup, near_dedup, line_dedup, substring_dedup       deduplication
    secret_scan                                                secret detection
    mixing, sharding, packing                                  sampling and layout of training data

Operators take DataFrames and read only the columns listed in their docstrings, so extra columns never cause name
collisions. Most eagerly materialize intermediate tables under `spark.checkpoint.dir`.
`jobs` runs each operator on a directory of tables. Nothing outside this package depends on it.
"""
