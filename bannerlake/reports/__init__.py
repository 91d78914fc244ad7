"""Exact reports on delivery, cost, audiences, attribution and app usage."""
