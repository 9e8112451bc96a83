"""Runnable plans: reports over a staging root and the warehouse jobs."""
