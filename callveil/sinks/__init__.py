"""Output sinks: tables with idempotent writes, named files, and notification transports."""
