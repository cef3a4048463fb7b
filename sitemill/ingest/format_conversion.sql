-- Every article, unchanged, once for each format.
SELECT unnest(['parquet', 'csv', 'json']) AS file_format, * FROM articles
