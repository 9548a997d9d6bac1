"""Reusable DataFrame operators: ranking, key multiplicities, distinct estimates, components, rules."""
