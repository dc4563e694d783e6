"""Runnable jobs and reports: each function takes a session and the folder holding the tables, loads
what it needs under declared schemas, and returns the result DataFrame."""
