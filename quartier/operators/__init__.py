"""DataFrame -> DataFrame operators over incidents, zones and labels."""
