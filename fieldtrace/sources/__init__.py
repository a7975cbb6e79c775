"""Sources and sinks: input tables, stored results and geospatial file formats."""
