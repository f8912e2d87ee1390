"""Reports for accounting, tax and sales management."""
