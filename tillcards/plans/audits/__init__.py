"""Audit jobs that report data quality issues in the inputs and their impact on the cards."""
