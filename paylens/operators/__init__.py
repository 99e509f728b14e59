"""DataFrame operators over payments, profiles and scores."""
