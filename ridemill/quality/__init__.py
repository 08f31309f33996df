"""Data quality: declarative checks on models, audits of raw deliveries and reconciliations."""
