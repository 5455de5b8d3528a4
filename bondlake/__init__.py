"""bondlake: Bronze, Silver and Gold layers for versioned bond quotes, as Spark jobs."""
