"""Table operators of the linkage protocol, each a DataFrame -> DataFrame step."""
