"""Analyses of business reviews."""
