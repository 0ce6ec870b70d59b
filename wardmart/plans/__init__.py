"""DataFrame transformations for the hospital data model. Jobs handle writing the results."""
