"""Sources and sinks: raw responses, stored tables, databases and exports."""
