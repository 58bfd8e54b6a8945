"""DataFrame transformations that turn sales lines into training examples and scores."""
