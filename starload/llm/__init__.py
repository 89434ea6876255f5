"""Preparation of text corpora for language-model training: filters, deduplication,
encoding, packing and sharding of a table of documents."""
