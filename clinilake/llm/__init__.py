"""Operators for preparing large text corpora: filtering, deduplication, masking, mixing, search and tokenization."""
