"""Punctuality reports on carriers, routes, airports and the network."""
