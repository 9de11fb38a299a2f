"""Loyalty programme business rules, implemented as DataFrame transformations."""
