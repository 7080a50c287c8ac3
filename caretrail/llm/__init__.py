"""Prepare a text corpus for training language models: filter, deduplicate, score, tokenize, pack and shard.

The text operators take a DataFrame with the columns `doc_id` and `text`, process each text in full, and
treat null text as empty. Intermediate tables are written to the shared checkpoint directory, so losing
an executor only reruns its active tasks. Nothing else in the library depends on this package.
"""
