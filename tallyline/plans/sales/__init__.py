"""Retail sales: weekly batch jobs, the persisted archive and totals, and product, offer and time-based reports."""
