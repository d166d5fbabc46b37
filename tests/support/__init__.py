"""Shared test utilities: synthetic tables, pure Python reference jobs and assertion helpers."""
