"""The pet-shop chain's warehouse: rules, dimensions, the order fact, reports and audits."""
