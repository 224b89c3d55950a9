"""Column functions: typing rules, SQL literals and geometry."""
