"""DataFrame operators: cleaning, features, labels, profiles and rankings."""
