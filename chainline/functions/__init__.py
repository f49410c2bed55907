"""Column expressions: time, features, codes and labels."""
