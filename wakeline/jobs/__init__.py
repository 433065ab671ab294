"""Jobs that read from one store and write results to another."""
