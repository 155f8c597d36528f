"""Analyses that combine the friend graph with the reviews of its members."""
