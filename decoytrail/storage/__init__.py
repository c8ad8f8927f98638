"""Storage layer: scratch tables, transactional tables and named text files."""
