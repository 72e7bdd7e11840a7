"""Readers and writers: tables, sheets, logs, SQL, databases and exports."""
