"""Readers and writers: Parquet inputs, headed CSV, landed JSON documents, JDBC."""
