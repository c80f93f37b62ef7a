"""DataFrame -> DataFrame operators over extract lines, silver legs and connections."""
