"""Referral graph analysis: chains, cycles, collusion, influence and distance to known fraud."""
