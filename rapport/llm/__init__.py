"""Preparing large text collections for training language models.

Each module holds one operation over a table of documents: tokenization,
near and exact deduplication, boilerplate removal, packing, sharding,
fingerprints, language identification and web archives.
``rapport.llm.jobs`` runs them over stored tables.
"""
