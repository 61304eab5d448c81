"""Column functions: values, plan ids and field-name classifiers."""
