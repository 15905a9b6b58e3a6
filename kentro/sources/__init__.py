"""Readers and writers for point and model text files, run folders and stored tables."""
