"""Readers of the raw inputs and writers of the curated outputs."""
