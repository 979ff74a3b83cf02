"""Raw file readers with explicit schemas, dataset definitions, and writers."""
