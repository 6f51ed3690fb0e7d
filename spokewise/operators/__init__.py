"""DataFrame operators: cleansing, keys, merges, star, quality, features, measures,
profiles, model, risk and statistics."""
