"""Preparation of training text: filters, near-copy removal, mixing, rendering."""
