"""Summaries of bills and labels for charts, dashboards and audits."""
