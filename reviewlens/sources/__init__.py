"""Readers of landed uploads and writers of Gold tables."""
