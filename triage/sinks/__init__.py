"""Durable result tables the jobs write and merge into."""
