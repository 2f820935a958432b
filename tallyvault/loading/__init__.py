"""Idempotent batch jobs that append to or update the tables of a ``Store``."""
