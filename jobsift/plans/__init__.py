"""Composed jobs: whole batch builds, searches and reports."""
