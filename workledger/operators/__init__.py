"""Relational building blocks: checks, loads, rules and referential actions."""
