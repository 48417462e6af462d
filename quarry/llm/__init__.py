"""Operators for preparing text corpora: near copies, repeated passages, language, toxicity, secrets, mixing."""
