"""Standalone jobs for each step of the daily report.

Use these to trace a disputed figure on a card by inspecting the output of any step, from table
scan to message. They call the same functions and operators as the daily run.
"""
