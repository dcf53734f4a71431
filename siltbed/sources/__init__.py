"""Reading dated landing files, stored schemas, business-system exports and parameterised SQL."""
