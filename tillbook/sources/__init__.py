"""Readers and writers for the landing bucket, file-based tables and relational databases."""
