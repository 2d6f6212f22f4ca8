"""Sources and sinks: registers, uploaded CSV lines, CSV part files and hand-over files."""
