"""Daily store and employee scorecards for a retail chain, built on Apache Spark."""

from tillcards.settings import Settings

__all__ = ["Settings"]
