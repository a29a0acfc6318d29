"""Storage layer: the warehouse's Parquet tables and the cluster's shared scratch space."""
