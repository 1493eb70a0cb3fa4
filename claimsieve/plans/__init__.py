"""Jobs over a folder of tables: each reads its inputs and returns or writes a result."""
