"""Jobs of the season pipeline, which exchange results through tables stored in a `Workspace`."""
