"""Reusable DataFrame operators: deduplication, interval expansion, running totals,
grain checks, reconciliation joins and dense cumulative series."""
