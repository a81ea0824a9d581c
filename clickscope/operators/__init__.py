"""DataFrame-to-DataFrame operators: features, profiles, cleaning, model stages."""
