"""Batch sinks: CSV, warehouse tables, JDBC and topics."""
