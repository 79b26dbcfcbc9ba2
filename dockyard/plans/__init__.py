"""Table pipelines, reports and load jobs built from the operators."""
