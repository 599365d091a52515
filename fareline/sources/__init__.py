"""Readers for raw trip files and stored tables."""
