"""Readers for the school-records tables."""
