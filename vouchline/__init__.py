"""Referral-programme reporting, fraud checks and data profiling on Apache Spark."""
