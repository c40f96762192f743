"""Jobs bound to a folder of tables, SQL views, and the timed report scripts."""
