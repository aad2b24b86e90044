"""Read export files, vocabulary releases and Parquet directories, and store tables."""
