"""Column expressions: JSON documents, URLs and audit stamps."""
