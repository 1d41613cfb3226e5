"""Jobs: each reads the input tables from a folder, runs operators and
returns (and where asked, stores) the result DataFrame."""
