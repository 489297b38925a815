"""Sources and sinks: the message log, the document archive, commits and models."""
