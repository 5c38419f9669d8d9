"""Readers for landed tables and cached documents, and table writers."""
