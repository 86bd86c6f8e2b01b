"""Offer and OTC product analytics: sales by product and store, and tracked product performance."""
