"""Reporting on the star schema: views, extracts, the dashboard and BI measures."""
