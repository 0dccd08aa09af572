"""The stages of the referral report: clean, deduplicate history, join, apply the reward rules, and format."""
