"""Early warning: scoring of performing loans, model training and model monitoring."""
