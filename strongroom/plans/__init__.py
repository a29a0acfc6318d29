"""Load plans: scheduled jobs that each write several tables in dependency order."""
