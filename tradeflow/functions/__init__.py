"""Column-level building blocks: XML parsing helpers, documents, envelopes, rendering, SQL registration."""
