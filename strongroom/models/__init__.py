"""Models trained on payment data, using Spark aggregates as features and Spark ML for training."""
