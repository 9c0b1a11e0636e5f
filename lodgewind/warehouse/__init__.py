"""DataFrame transformations for the staging layer and the star schema."""
