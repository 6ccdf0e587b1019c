"""DataFrame -> DataFrame operators of the collection flow and its reports."""
