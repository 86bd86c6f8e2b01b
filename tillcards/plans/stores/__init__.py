"""Store performance analytics: manager and monthly rollups, trends and peer comparisons."""
