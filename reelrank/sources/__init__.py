"""Readers for rating landing lines and the other input tables."""
