"""Generic DataFrame operators that stay distributed under heavy key skew.

They contain no referral-specific logic.
"""
