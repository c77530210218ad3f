"""Data sources and storage: exported tables, external databases, the raw zone and the versioned stores."""
