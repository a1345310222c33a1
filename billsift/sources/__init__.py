"""Readers for invoice tables and CSV exports."""
