"""Sources and sinks: yearly extract readers and the lake of stored tables and views."""
