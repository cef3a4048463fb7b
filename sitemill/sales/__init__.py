"""Reports on orders, line items and customers."""
