"""Analyses of the friend graph."""
