"""Build the customer, product and date dimensions and maintain their history."""
