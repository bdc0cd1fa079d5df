"""Jobs that train, validate, explain and apply the literacy models."""
