"""Where data comes from and goes to: landed files, bronze, manifests, tables."""
