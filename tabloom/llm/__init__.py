"""Training data preparation for language models: filtering, deduplication, search, mixing, tokenization and sharding.

Nothing else in the library imports this package. ``queries`` applies each operator to the corpus tables, and
``stages`` wraps the operators that transform one document table into another.
"""
