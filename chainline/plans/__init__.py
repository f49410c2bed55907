"""End-to-end plans composed from the operators: ingest, label, recommend, retrain."""
