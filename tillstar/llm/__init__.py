"""Text preprocessing for model training: filtering, deduplication, mixing, tokenising, packing and sharding.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Where an operator returns its
input's columns, a result column replaces any input column of the same name, and all others pass through.
"""
