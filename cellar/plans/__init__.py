"""Recipes: purchase counts, item profiles, examples and the daily flow."""
