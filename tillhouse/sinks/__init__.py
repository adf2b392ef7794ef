"""Output sinks: sorted result tables in folders or catalogs, and tables that are updated incrementally per batch."""
