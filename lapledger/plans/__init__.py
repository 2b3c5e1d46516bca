"""Warehouse batch jobs, in run order: extract, staging, load, star schema, views and reports."""
