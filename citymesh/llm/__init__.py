"""Preparation of training text: filtering, deduplication, extraction, scoring and tokenisation."""
