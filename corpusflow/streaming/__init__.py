"""Structured Streaming jobs: live counter tables and online logistic regression."""
