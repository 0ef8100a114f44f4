"""End-to-end batch jobs and the catalogue of named queries over a folder of tables."""
