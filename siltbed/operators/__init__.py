"""DataFrame-to-DataFrame operators. They store no data and are not tied to any specific table or column."""
