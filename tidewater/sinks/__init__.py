"""Table declaration, loading modes and exports."""
