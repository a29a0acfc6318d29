"""Warehouse inputs: source table schemas and readers, and cleaned views of the payment feed."""
