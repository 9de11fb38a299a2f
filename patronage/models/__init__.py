"""Recommender models and evaluation for (`user_id`, `item_id`, `rating`) data."""
