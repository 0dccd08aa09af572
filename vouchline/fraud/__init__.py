"""Fraud analysis: why referrals fail validation, and abuse patterns that row-level rules cannot detect."""
