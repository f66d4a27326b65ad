"""Readers of landed inputs and writers of stored results."""
