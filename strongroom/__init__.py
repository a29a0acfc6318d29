"""Load payments and master data into a Data Vault and a reporting mart using Spark."""

__version__ = "0.1.0"
