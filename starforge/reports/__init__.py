"""Warehouse reports on standings, form, results and clubs."""
