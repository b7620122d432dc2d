"""Preparing text for training language models: filtering, deduplication, mixing and tokenised output."""
