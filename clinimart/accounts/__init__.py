"""Console accounts: their sessions, roles, permissions and menus."""
