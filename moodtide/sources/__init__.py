"""Readers and writers of the landed tables and the stored snapshot history."""
