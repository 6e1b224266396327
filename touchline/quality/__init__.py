"""Data quality tests and audits for stored and incoming data."""
