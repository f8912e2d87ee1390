"""Audit checks that detect duplicate payments, missed payments and lost balances."""
