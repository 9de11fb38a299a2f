"""Loyalty-programme analytics and recommenders on Apache Spark."""

from patronage.session import build_session

__all__ = ["build_session"]
