"""Machine learning models. Each is trained on orders up to a cutoff date and evaluated on later orders."""
