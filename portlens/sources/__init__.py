"""Readers for the profile tables and writers for job results."""
