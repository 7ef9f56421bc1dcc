"""Data sources and sinks: tables, directories of tables and paginated APIs."""
