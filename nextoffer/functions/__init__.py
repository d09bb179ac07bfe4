"""Column expressions built from Spark functions. Nothing here reads data or triggers a job."""
