"""Sinks for tables, cards and messages.

Each sink takes an output directory and writes only to its own tables, under fixed names.
The directory itself and any other contents are left untouched.
"""
