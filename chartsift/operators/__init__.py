"""DataFrame -> DataFrame operators of the feature build and its reports."""
