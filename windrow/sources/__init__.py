"""Sources and sinks: input tables, topics, dumps and tables maintained by jobs."""
