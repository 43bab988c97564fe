"""Models fitted to tick data using Spark ML or SQL regression aggregates."""
