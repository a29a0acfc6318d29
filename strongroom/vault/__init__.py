"""The Data Vault: staging with hash keys, hub, link and satellite definitions, and their loads."""
