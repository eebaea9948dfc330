"""Rerunnable batch jobs that chain operators between input and output folders."""
