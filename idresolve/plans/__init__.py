"""Runnable queries and list-driven jobs over a folder of tables."""
