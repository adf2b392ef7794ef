"""Prepare text corpora for training language models: extract, filter, deduplicate, tokenize and pack.

Spark handles partitioning, joins and aggregation; within each task, NumPy processes Arrow batches of bounded size.
The rest of the library doesn't depend on this package.
"""
