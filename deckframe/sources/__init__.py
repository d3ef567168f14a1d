"""Readers for stored tables, landed responses, saved files and the card catalog."""
