"""Readers for the warehouse tables and their upstream text files."""
