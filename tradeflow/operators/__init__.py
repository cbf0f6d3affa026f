"""DataFrame-to-DataFrame operators over trade messages, documents, tables and run logs."""
