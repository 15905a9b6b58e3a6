"""Structured Streaming jobs that apply and update a model as points arrive."""
