"""Machine learning models trained on the deposit legs."""
