"""End-to-end jobs: each reads a folder of tables and returns (and where needed writes) its result."""
