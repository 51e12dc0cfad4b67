"""Jobs that maintain the key-value hash, the relational table and the document index."""
