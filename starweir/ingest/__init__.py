"""Ingestion of landed HTTP feed responses into the posts table, with audit logging and monitoring."""
