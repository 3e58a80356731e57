"""Reusable DataFrame transformations shared by the jobs, views and reports."""
