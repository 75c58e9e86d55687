"""The jobs. Each module holds the transformations (DataFrame in, DataFrame
out) and the job functions ``(spark, source_folder) -> DataFrame`` that read
the extracts, publish their tables and return the published result."""
