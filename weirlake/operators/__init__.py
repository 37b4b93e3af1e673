"""Shared DataFrame operators that return exact results and stay parallel under key skew."""
