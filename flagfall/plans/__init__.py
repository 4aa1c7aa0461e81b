"""Monthly batch jobs: extract a month, transform all landings, register the tables and run the data quality gate."""
