"""Generic DataFrame operators for dimensional warehouses, independent of the sales schema."""
