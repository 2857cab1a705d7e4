"""Input sources: tables, folder trees, and buckets with lookup by key."""
